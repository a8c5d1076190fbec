"""Tag name categories, based on the parsing and rendering sections of the HTML standard."""


def _tag_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


VOID = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
# Document-level elements are always implied, so their explicit tags have no effect.
DOCUMENT_STRUCTURE = _tag_set("body head html")
# Elements that render no text: metadata, code, and fallback content for features that browsers support.
NON_RENDERED = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
)

HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
DEFINITION_PARTS = _tag_set("dd dt")
PREFORMATTED = _tag_set("listing plaintext pre textarea xmp")
INDENTED = _tag_set("blockquote dd")

CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption tr")
# Direct children of these elements, other than table parts, are rendered before the table (foster parenting).
TABLE_STRUCTURE = ROW_GROUPS | _tag_set("table tr")

# Block elements rendered with a blank line above and below.
SPACED_BLOCKS = (
    HEADINGS
    | LISTS
    | _tag_set("blockquote dl figure hr listing p plaintext pre table xmp")
)
# Block elements whose start tag implicitly closes an open paragraph.
PARAGRAPH_CLOSING_TAGS = (
    SPACED_BLOCKS
    | DEFINITION_PARTS
    | _tag_set(
        "address article aside center details dialog div fieldset figcaption footer form header hgroup li main"
    )
    | _tag_set("nav search section summary")
)
BLOCKS = (
    PARAGRAPH_CLOSING_TAGS | TABLE_PARTS | _tag_set("legend optgroup option textarea")
)

# A tag inside one of these elements cannot close an element outside it.
SCOPE_BOUNDARIES = CELLS | _tag_set("button caption noscript object table template")
