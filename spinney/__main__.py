"""Entry point for ``python -m spinney`` and ``spark-submit``."""

from spinney.cli import main

if __name__ == "__main__":
    main()
