"""Run the main jobs from the command line: ``python -m versemill --help``.

The Spark session is configured externally, through ``spark-submit`` or ``spark-defaults.conf``.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import SparkSession

from versemill.jobs import answers, corpus, training
from versemill.operators.model import Hyperparameters
from versemill.operators.skipgram import SkipGram
from versemill.operators.splits import Split
from versemill.sources.files import safe_overwrite_writer
from versemill.sources.tables import open_stream
from versemill.streaming.requests import Answers

_ARGUMENT_HELP = {
    "pages": "Parquet files of stored search responses",
    "lookup": "Parquet files of the provider's lyrics",
    "base": "the base corpus, as Parquet or CSV",
    "folder": "a folder of CSV files, each with a header",
    "quarantine": "the folder that accounts for every record, accepted or rejected",
    "collected": "Parquet files of collected songs",
    "corpus": "a labelled corpus, as Parquet or CSV",
    "requests": "Parquet files of submitted texts",
    "model": "the folder of the model",
    "output": "the folder to write to",
    "text": "the lyrics of one song",
    "name": "a query of versemill.plans, such as text.top_stems_by_genre",
    "data": "the folder of input tables",
}


def _build_corpus(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Collect new songs and write both the new songs and the merged corpus as CSV."""
    input_paths = args.pages, args.lookup, args.base
    return {
        "songs": corpus.build_corpus(
            spark, *input_paths, args.output, args.tracks_per_genre
        ).count()
    }


def _import_csv(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Merge a directory of CSV files into one corpus, quarantining invalid files and records."""
    result = corpus.import_csv_folder(spark, args.folder, args.output, args.quarantine)
    return {"songs": result.accepted.count(), "rejects": result.rejected.count()}


def _clean(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Clean and deduplicate previously collected songs, and write them as CSV."""
    return {
        "songs": corpus.clean_collected_songs(
            spark, args.collected, args.output, args.genre
        ).count()
    }


def _train(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Cross-validate, refit and save a model, creating a new version if one already exists."""
    result = training.train_and_evaluate(
        spark, args.corpus, args.model, _build_training_recipe(args)
    )
    return {**result.model.statistics._asdict(), "test_accuracy": result.test_accuracy}


def _load_or_train_model(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Load the saved model, or train one if none exists, and report a summary."""
    return (
        training.start_up(spark, args.corpus, args.model, _build_training_recipe(args))
        .first()
        .asDict()
    )


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Measure a model's accuracy on a whole corpus."""
    return training.evaluate_model(spark, args.corpus, args.model).first().asDict()


def _classify(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Predict the genre of a single text."""
    genre, probabilities = answers.classify_text(spark, args.text, args.model)
    return {"predicted_genre": genre, "probabilities": probabilities}


def _answer_requests(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run batch inference on a table of requests."""
    return {
        "answers": answers.answer_requests(
            spark, args.requests, args.model, args.output
        ).count()
    }


def _answer_request_stream(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run streaming inference on incoming request files, resuming from the last checkpoint."""
    job = Answers(spark, args.output, args.model)
    job.start(
        open_stream(spark, args.requests, "genre_requests"), args.every
    ).awaitTermination()
    return {"batches": len(job.table.batches())}


def _run_all(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Build the corpus, train a model and score all requests, reusing the output of completed steps."""
    input_paths = args.pages, args.lookup, args.base, args.requests
    result = answers.build_train_and_answer(
        spark, *input_paths, args.output, _build_training_recipe(args)
    )
    return {"corpus_rows": result.corpus_rows, "test_accuracy": result.test_accuracy}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run a predefined query and write its result as Parquet."""
    module_name, _, function_name = args.name.partition(".")
    query = getattr(import_module(f"versemill.plans.{module_name}"), function_name)
    safe_overwrite_writer(query(spark, args.data), args.output).parquet(args.output)
    return {"rows": spark.read.parquet(args.output).count()}


def _build_training_recipe(args: argparse.Namespace) -> training.Recipe:
    param_grid = [
        Hyperparameters(
            SkipGram(size, min_count=args.min_count), reg_param, args.max_iter
        )
        for size in args.vector_size
        for reg_param in args.reg_param
    ]
    return training.Recipe(grid=param_grid, split=Split(args.train_share, args.folds))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="versemill", description="Build lyrics corpora and classify them by genre."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., dict], *required_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in required_args:
            subparser.add_argument(
                f"--{arg_name}", required=True, help=_ARGUMENT_HELP[arg_name]
            )
        return subparser

    corpus_parser = add_command(
        "build-corpus", _build_corpus, "pages", "lookup", "base", "output"
    )
    corpus_parser.add_argument(
        "--tracks-per-genre", type=int, help="take only each genre's first search hits"
    )
    add_command("import-csv", _import_csv, "folder", "output", "quarantine")
    clean_parser = add_command("clean", _clean, "collected", "output")
    clean_parser.add_argument("--genre", help="label all the songs with this genre")
    _add_training_options(add_command("train", _train, "corpus", "model"))
    _add_training_options(
        add_command("start-up", _load_or_train_model, "corpus", "model")
    )
    add_command("evaluate", _evaluate, "corpus", "model")
    add_command("classify", _classify, "model", "text")
    add_command("answer", _answer_requests, "requests", "model", "output")
    stream_parser = add_command(
        "answer-stream", _answer_request_stream, "requests", "model", "output"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '30 seconds'"
    )
    _add_training_options(
        add_command(
            "run-all", _run_all, "pages", "lookup", "base", "requests", "output"
        )
    )
    add_command("query", _run_query, "name", "data", "output")
    return parser


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--train-share", type=float, default=Split.train_share)
    parser.add_argument("--folds", type=int, default=Split.folds)
    parser.add_argument(
        "--vector-size",
        type=int,
        nargs="+",
        default=[SkipGram.size],
        help="sizes to try",
    )
    parser.add_argument(
        "--reg-param",
        type=float,
        nargs="+",
        default=[Hyperparameters.reg_param],
        help="penalties to try",
    )
    parser.add_argument("--min-count", type=int, default=SkipGram.min_count)
    parser.add_argument("--max-iter", type=int, default=Hyperparameters.max_iter)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report as a line of JSON."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("versemill").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"versemill {args.command}").getOrCreate()
    print(json.dumps(args.run(spark, args)))


if __name__ == "__main__":
    main()
