"""Entry point for ``python -m formbook`` and ``spark-submit``."""

from formbook.cli import main

if __name__ == "__main__":
    main()
