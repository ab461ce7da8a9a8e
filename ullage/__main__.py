"""Entry point for ``python -m ullage`` and ``spark-submit``."""

from ullage.cli import main

if __name__ == "__main__":
    main()
