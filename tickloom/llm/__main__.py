"""Entry point for running corpus jobs with ``python -m tickloom.llm`` or ``spark-submit``."""

from tickloom.llm.cli import main

if __name__ == "__main__":
    main()
