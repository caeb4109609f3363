"""Entry point for `python -m leadloom` and `spark-submit`."""

from leadloom.cli import main

if __name__ == "__main__":
    main()
