"""Entry point for ``python -m moodatlas`` and spark-submit."""

from moodatlas.cli import main

if __name__ == "__main__":
    main()
