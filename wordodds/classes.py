"""Definition and validation of the class names a model can predict."""

from collections.abc import Iterable

# The four top-level news classes: corporate, economics, government and markets.
NEWS_CLASSES = ("CCAT", "ECAT", "GCAT", "MCAT")


def normalize_classes(names: Iterable[str]) -> tuple[str, ...]:
    """Validate class names and return them in byte order, which is used to break ties between scores.

    Labels are matched by substring, so a name contained in another would also match that class's documents.
    Names cannot contain whitespace because it is the field delimiter in saved text files.
    """
    classes = tuple(sorted(names))
    if not classes:
        raise ValueError("the class list is empty")
    for name in classes:
        if not name or any(character.isspace() for character in name):
            raise ValueError(f"class name {name!r} is empty or holds white space")
    all_names = " ".join(classes)
    for name in classes:
        if all_names.count(name) > 1:
            raise ValueError(f"class name {name!r} is repeated or contained in another")
    return classes
