"""Entry point for ``python -m earnmark`` and ``spark-submit``."""

from earnmark.cli import main

if __name__ == "__main__":
    main()
