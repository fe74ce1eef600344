"""Makes the package runnable with `python -m aerostrata` and with `spark-submit`."""

from aerostrata.cli import main

if __name__ == "__main__":
    main()
