"""Entry point for `python -m clickstrata` and for `spark-submit`."""

from clickstrata.cli import main

if __name__ == "__main__":
    main()
