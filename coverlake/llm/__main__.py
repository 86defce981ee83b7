"""``python -m coverlake.llm JOB INPUT_DIR OUTPUT_DIR`` runs a text job and writes its result."""

import inspect
from argparse import ArgumentParser

from coverlake.llm import jobs
from coverlake.session import build_session


def main() -> None:
    """Run the job specified on the command line."""
    parser = ArgumentParser(
        "python -m coverlake.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if (
            job.__module__ == jobs.__name__
            and "input_dir" in inspect.signature(job).parameters
        ):
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.add_argument(
                "input_dir", help="the folder with each table as <table>.parquet"
            )
            subparser.add_argument(
                "output_dir", help="a new folder for the result, as Parquet"
            )
    args = parser.parse_args()
    getattr(jobs, args.job)(build_session(), args.input_dir).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
