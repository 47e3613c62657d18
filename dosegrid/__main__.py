"""Entry point for `python -m dosegrid` and `spark-submit`."""

from dosegrid.cli import main

if __name__ == "__main__":
    main()
