"""Entry point for ``python -m tagtrail`` and for ``spark-submit``."""

from tagtrail.cli import main

if __name__ == "__main__":
    main()
