"""Entry point for ``python -m aftersale`` and spark-submit."""

from aftersale.cli import main

if __name__ == "__main__":
    main()
