"""Entry point for ``python -m starlex`` and for ``spark-submit``."""

from starlex.cli import main

if __name__ == "__main__":
    main()
