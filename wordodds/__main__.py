"""Entry point for ``python -m wordodds`` and for ``spark-submit``."""

from wordodds.cli import main

if __name__ == "__main__":
    main()
