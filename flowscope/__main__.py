"""Entry point for ``python -m flowscope`` and ``spark-submit``."""

from flowscope.cli import main

if __name__ == "__main__":
    main()
