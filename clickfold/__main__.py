"""Entry point for ``python -m clickfold`` and for ``spark-submit``."""

from clickfold.cli import main

if __name__ == "__main__":
    main()
