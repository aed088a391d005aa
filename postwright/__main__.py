"""Entry point for `python -m postwright` and spark-submit."""

from postwright.cli import main

if __name__ == "__main__":
    main()
