"""Entry point for `python -m downfield` and for `spark-submit`."""

from downfield.cli import main

if __name__ == "__main__":
    main()
