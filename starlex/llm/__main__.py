"""Entry point for ``python -m starlex.llm`` and for ``spark-submit``."""

from starlex.llm.cli import main

if __name__ == "__main__":
    main()
