"""Run a job with ``python -m haulscope``, or by passing this file to spark-submit."""

from haulscope.cli import main

if __name__ == "__main__":
    main()
