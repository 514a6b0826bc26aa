"""Run an eigenlens job. A store is a directory, or its listing table with a path ending in .parquet."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from eigenlens import storage
from eigenlens.functions.paths import LABEL_SEGMENT
from eigenlens.operators.axes import Axes
from eigenlens.operators.batches import ARRAY, PACKED
from eigenlens.operators.inference import Network
from eigenlens.operators.inventory import find_skipped_files
from eigenlens.operators.planes import FIRST_PLANE, View
from eigenlens.operators.timings import build_run_catalog
from eigenlens.plans import analysis, exports, extraction, learning, listing, reduction
from eigenlens.plans.refresh import refresh_features
from eigenlens.plans.sweep import run_size_sweep
from eigenlens.queries.catalog import all_queries
from eigenlens.session import build_session
from eigenlens.sinks.files import write_table
from eigenlens.sources.artifacts import read_report_lines, read_store
from eigenlens.sources.images import read_all_files
from eigenlens.sources.networks import layered_network, onnx_network
from eigenlens.sources.tables import is_table, read_parquet, stream_parquet
from eigenlens.streaming import features as feature_streams
from eigenlens.streaming import reports as report_streams
from eigenlens.streaming import uploads as upload_streams

Job = Callable[[SparkSession, Namespace], None]

ARGUMENT_SPECS = {
    "images": {"help": "image store"},
    "outputs": {"help": "store that earlier runs wrote to"},
    "folder": {"help": "folder tree of any files"},
    "uploads": {"help": "Parquet table of put and delete events"},
    "vectors": {"help": "Parquet table of features, such as featurize writes"},
    "table": {"help": "Parquet table to export"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "data": {"help": "data folder of Parquet tables"},
    "target": {"help": "folder to write to"},
    "result": {"help": "folder that the result replaces, with all that is in it"},
    "nb_images": {
        "type": int,
        "help": "nominal image count, for the names and the report",
    },
    "nb_workers": {"type": int, "help": "worker count, for the names and the report"},
    "--network": {
        "required": True,
        "help": "an .onnx file, or a Parquet table of layers",
    },
    "--network-name": {"help": "which network of the layer table to use"},
    "--axes": {"required": True, "help": "Parquet table of saved axes"},
    "--basis": {"default": "pca", "help": "which basis of that table to use"},
    "--model": {"required": True, "help": "model folder written by train"},
    "--width": {"type": int, "required": True, "help": "features per row"},
    "--components": {"type": int, "default": 2, "help": "number of axes"},
    "--uncentered": {
        "action": "store_true",
        "help": "fit singular vectors instead of principal axes",
    },
    "--stamp": {
        "help": "yyyyMMdd_HHmmss of a stopped run whose outputs are to be replaced"
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on an undecodable file instead of setting it aside",
    },
    "--buckets": {"type": int, "help": "parts of a new table that are rewritten apart"},
    "--plane": {
        "type": int,
        "nargs": 2,
        "action": "append",
        "help": "two axes counted from 0; may be repeated",
    },
    "--xlim": {"type": float, "nargs": 2, "help": "x limits of the view"},
    "--ylim": {"type": float, "nargs": 2, "help": "y limits of the view"},
    "--images": {
        "help": "image store that the runs were made from, whose class folders label the points"
    },
    "--label-segment": {
        "type": int,
        "help": "for CSV files from elsewhere, the path segment of the class",
    },
    "--key": {
        "help": "column that identifies a row; by default image_id, frame_id or path"
    },
    "--packed": {
        "action": "store_true",
        "help": "store float32 bytes, which are faster but opaque to SQL and jobs",
    },
    "--tolerance": {
        "type": float,
        "default": reduction.AXIS_TOLERANCE,
        "help": "relative residual of each axis",
    },
    "--cache-bytes": {
        "type": int,
        "help": "disk for wide features; images beyond it are inferred in each pass",
    },
    "--prefix": {
        "help": "what the paths start with; by default store://<name of the folder>/"
    },
    "--all-images": {
        "action": "store_true",
        "help": "learn from every labelled image and hold none out",
    },
    "--nb-images": {
        "type": int,
        "help": "also write the runs of this image count, for a chart against workers",
    },
    "--nb-workers": {
        "type": int,
        "help": "also write the runs of this worker count, for a chart against images",
    },
    "--interval": {
        "help": 'keep running, such as every "1 minute", instead of stopping when caught up'
    },
}

INPUT_PATH_ARGS = (
    "images",
    "outputs",
    "folder",
    "vectors",
    "table",
    "data",
    "network",
    "axes",
)
NETWORK_ARGS = ("--network", "--network-name")
AXES_ARGS = ("--axes", "--basis")
JOBS: dict[Job, Sequence[str]] = {}


def job(*arg_names: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand, using its name, its docstring and the given ``ARGUMENT_SPECS`` keys."""

    def register(job_func: Job) -> Job:
        JOBS[job_func] = arg_names
        return job_func

    return register


def _network(spark: SparkSession, args: Namespace) -> Network:
    if args.network.endswith(".onnx"):
        return onnx_network(spark, args.network)
    return layered_network(
        read_parquet(spark, args.network, "model_layers"), args.network_name
    )


def _load_axes(spark: SparkSession, args: Namespace) -> Axes:
    return Axes.from_table(read_parquet(spark, args.axes, "saved_axes"), args.basis)


def _resolve_output_path(spark: SparkSession, args: Namespace) -> str:
    """Return the output directory, raising ``ValueError`` if overwriting it would delete one of the job's inputs."""
    output_prefix = f"{storage.qualify_path(spark, args.result)}/"
    for path in (getattr(args, name) for name in INPUT_PATH_ARGS if name in args):
        if f"{storage.qualify_path(spark, path)}/".startswith(output_prefix):
            raise ValueError(f"replacing {args.result} would remove the input {path}")
    return args.result


def _build_run_config(args: Namespace) -> reduction.Run:
    timestamp = args.stamp or reduction.stamp_now()
    return reduction.Run(
        args.target,
        args.nb_images,
        args.nb_workers,
        timestamp,
        args.tolerance,
        args.cache_bytes,
    )


@job(
    "images",
    "nb_images",
    "nb_workers",
    "target",
    *NETWORK_ARGS,
    "--components",
    "--stamp",
    "--tolerance",
    "--cache-bytes",
)
def pca(spark: SparkSession, args: Namespace) -> None:
    """Run PCA on image features and write the projections as Parquet, with a timing report."""
    reduction.run_pca(
        spark,
        args.images,
        _network(spark, args),
        _build_run_config(args),
        args.components,
    )


@job(
    "images",
    "nb_images",
    "nb_workers",
    "target",
    *NETWORK_ARGS,
    "--components",
    "--stamp",
    "--tolerance",
    "--cache-bytes",
)
def svd(spark: SparkSession, args: Namespace) -> None:
    """Run uncentered SVD on image features and write the projections as CSV, with a timing report."""
    reduction.run_svd(
        spark,
        args.images,
        _network(spark, args),
        _build_run_config(args),
        args.components,
    )


@job("images", "nb_workers", "target", *NETWORK_ARGS)
def sweep(spark: SparkSession, args: Namespace) -> None:
    """Benchmark the PCA job on each data_<n> directory tree in a store."""
    run_size_sweep(
        spark, args.images, _network(spark, args), args.nb_workers, args.target
    )


@job("folder", "result", "--prefix")
def list_store(spark: SparkSession, args: Namespace) -> None:
    """Write a directory tree as a listing table, including empty and hidden files. Name the output *.parquet."""
    listing.list_store(
        spark, args.folder, _resolve_output_path(spark, args), args.prefix
    )


@job("images", "result")
def audit(spark: SparkSession, args: Namespace) -> None:
    """Write a table of the files an image scan skips, with the reason for each."""
    write_table(
        find_skipped_files(read_all_files(spark, args.images)),
        _resolve_output_path(spark, args),
    )


@job("images", "result", "--strict")
def decode(spark: SparkSession, args: Namespace) -> None:
    """Decode images into a table of RGB pixels."""
    extraction.decode_store(
        spark, args.images, _resolve_output_path(spark, args), args.strict
    )


@job("images", "result", *NETWORK_ARGS, "--packed")
def featurize(spark: SparkSession, args: Namespace) -> None:
    """Extract image features and write them to a table."""
    layout = PACKED if args.packed else ARRAY
    extraction.featurize_store(
        spark,
        args.images,
        _network(spark, args),
        _resolve_output_path(spark, args),
        layout,
    )


@job("images", "uploads", "target", *NETWORK_ARGS, "--buckets")
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply upload and delete events to a store's feature table."""
    refresh_features(
        spark,
        args.images,
        args.uploads,
        _network(spark, args),
        args.target,
        args.buckets,
    )


@job("images", "result", *NETWORK_ARGS, *AXES_ARGS)
def project(spark: SparkSession, args: Namespace) -> None:
    """Project images onto saved axes without refitting."""
    extraction.project_store(
        spark,
        args.images,
        _network(spark, args),
        _load_axes(spark, args),
        _resolve_output_path(spark, args),
    )


@job("images", "target", *NETWORK_ARGS, "--all-images")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a classifier on the class directories and predict labels for the newest and the unlabelled images."""
    train_func = (
        learning.train_final_model if args.all_images else learning.train_on_store
    )
    train_func(spark, args.images, _network(spark, args), args.target)


@job("images", "target", *NETWORK_ARGS, "--model")
def classify(spark: SparkSession, args: Namespace) -> None:
    """Classify images with a saved model."""
    learning.classify_store(
        spark, args.images, _network(spark, args), args.model, args.target
    )


@job("vectors", "result", "--width", "--key")
def validate(spark: SparkSession, args: Namespace) -> None:
    """Convert archived features to dense vectors and quarantine rows that are invalid for fitting."""
    extraction.validate_vectors(
        spark, args.vectors, args.width, _resolve_output_path(spark, args), args.key
    )


@job("vectors", "result", "--width", "--components", "--uncentered", "--key")
def fit(spark: SparkSession, args: Namespace) -> None:
    """Fit axes to archived features and save them as basis "pca" or "svd"."""
    output_path = _resolve_output_path(spark, args)
    learning.fit_archive(
        spark,
        args.vectors,
        args.width,
        output_path,
        args.components,
        not args.uncentered,
        args.key,
    )


@job("vectors", "result", "--width", "--key")
def tsne(spark: SparkSession, args: Namespace) -> None:
    """Write a two-dimensional t-SNE embedding of archived features as CSV."""
    learning.draw_map(
        spark, args.vectors, args.width, _resolve_output_path(spark, args), args.key
    )


@job("vectors", "result", *AXES_ARGS, "--key")
def export_scores(spark: SparkSession, args: Namespace) -> None:
    """Project archived features onto saved axes and write the scores as CSV."""
    exports.export_scores_csv(
        spark,
        args.vectors,
        _load_axes(spark, args),
        _resolve_output_path(spark, args),
        args.key,
    )


@job("table", "result")
def export_points(spark: SparkSession, args: Namespace) -> None:
    """Write a table of projected points as Parquet with a vector column."""
    exports.export_points_parquet(spark, args.table, _resolve_output_path(spark, args))


@job("table", "target")
def export_reports(spark: SparkSession, args: Namespace) -> None:
    """Append new runs from a timing table to a CSV directory."""
    exports.export_reports_csv(spark, args.table, args.target)


@job("outputs", "result")
def runs(spark: SparkSession, args: Namespace) -> None:
    """Write a catalog of a store's runs, flagging missing reports and incomplete output."""
    write_table(
        build_run_catalog(read_store(spark, args.outputs)),
        _resolve_output_path(spark, args),
    )


@job("outputs", "target", "--buckets")
def gather(spark: SparkSession, args: Namespace) -> None:
    """Compact a store's report files into one table."""
    analysis.compact_reports(spark, args.outputs, args.target, args.buckets)


@job("outputs", "target", "--nb-images", "--nb-workers")
def scalability(spark: SparkSession, args: Namespace) -> None:
    """Report elapsed time by worker count and by image count."""
    analysis.report_scalability(
        spark, args.outputs, args.target, args.nb_images, args.nb_workers
    )


@job(
    "outputs",
    "target",
    "--images",
    "--plane",
    "--xlim",
    "--ylim",
    "--components",
    "--label-segment",
)
def planes(spark: SparkSession, args: Namespace) -> None:
    """Build plot and legend tables for the factorial planes of saved projections."""
    axis_pairs = [tuple(pair) for pair in args.plane or [FIRST_PLANE]]
    viewports = dict.fromkeys(axis_pairs, View(args.xlim, args.ylim))
    if args.images:
        analysis.build_run_plane_tables(
            spark, args.outputs, args.images, args.target, axis_pairs, viewports
        )
    elif args.label_segment or is_table(args.outputs):
        segment = args.label_segment or LABEL_SEGMENT
        analysis.build_plane_tables(
            spark,
            args.outputs,
            args.target,
            axis_pairs,
            viewports,
            args.components,
            segment,
        )
    else:
        raise ValueError(
            "say where the labels come from, with --images or --label-segment"
        )


@job("uploads", "target", *NETWORK_ARGS, "--interval")
def stream_features(spark: SparkSession, args: Namespace) -> None:
    """Featurize images as they are uploaded."""
    events = stream_parquet(spark, args.uploads, "image_uploads")
    upload_streams.featurize_uploads(
        events, _network(spark, args), args.target, args.interval
    ).awaitTermination()


@job("uploads", "target", *NETWORK_ARGS, "--model", "--interval")
def stream_classes(spark: SparkSession, args: Namespace) -> None:
    """Classify images with a saved model as they are uploaded."""
    events = stream_parquet(spark, args.uploads, "image_uploads")
    network = _network(spark, args)
    upload_streams.classify_uploads(
        events, network, args.model, args.target, args.interval
    ).awaitTermination()


@job("uploads", "target", "--buckets", "--interval")
def stream_catalog(spark: SparkSession, args: Namespace) -> None:
    """Maintain a catalog of uploaded files."""
    events = stream_parquet(spark, args.uploads, "image_uploads")
    upload_streams.maintain_catalog(
        events, args.target, args.buckets, args.interval
    ).awaitTermination()


@job("uploads", "target", "--interval")
def stream_windows(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly upload counts per class."""
    events = stream_parquet(spark, args.uploads, "image_uploads")
    upload_streams.maintain_windows(
        events, args.target, interval=args.interval
    ).awaitTermination()


@job("vectors", "target", *AXES_ARGS, "--interval")
def stream_positions(spark: SparkSession, args: Namespace) -> None:
    """Project a feature stream onto saved axes and maintain each class's daily position."""
    vectors = stream_parquet(spark, args.vectors, "feature_vectors")
    feature_streams.maintain_class_positions(
        vectors, _load_axes(spark, args), args.target, args.interval
    ).awaitTermination()


@job("vectors", "target", "--width", "--components", "--interval")
def stream_axes(spark: SparkSession, args: Namespace) -> None:
    """Maintain the principal axes of a feature stream."""
    vectors = stream_parquet(spark, args.vectors, "feature_vectors")
    feature_streams.maintain_axes(
        vectors, args.width, args.target, args.components, args.interval
    ).awaitTermination()


@job("outputs", "target", "--interval")
def stream_timings(spark: SparkSession, args: Namespace) -> None:
    """Maintain a summary of timing reports as they arrive in a store."""
    lines = read_report_lines(spark, args.outputs, streaming=True)
    report_streams.maintain_timings(
        lines, args.target, args.interval
    ).awaitTermination()


@job("name", "data", "result")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data directory and write the result as Parquet."""
    write_table(
        all_queries()[args.name](spark, args.data), _resolve_output_path(spark, args)
    )


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments. The result's ``job`` attribute is the function to call with them."""
    parser = ArgumentParser(prog="eigenlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job_func, arg_names in JOBS.items():
        name = job_func.__name__.replace("_", "-")
        summary = job_func.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job_func)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENT_SPECS[arg_name])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_args(argv)
    with build_session() as spark:
        args.job(spark, args)
