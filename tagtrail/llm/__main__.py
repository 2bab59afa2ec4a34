"""Entry point for ``python -m tagtrail.llm`` and for ``spark-submit``."""

from tagtrail.llm.jobs import main

if __name__ == "__main__":
    main()
