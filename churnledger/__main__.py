"""CLI entry point for `python -m churnledger` and spark-submit."""

from churnledger.cli import main

if __name__ == "__main__":
    main()
