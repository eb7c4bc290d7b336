"""Entry point for ``python -m flowscope.llm`` and ``spark-submit``."""

from flowscope.llm.jobs import main

if __name__ == "__main__":
    main()
