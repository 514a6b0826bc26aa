import pytest

from eigenlens import cli
from eigenlens.sources.tables import SCHEMAS, table_path
from tests.pictures import make_noise_image, encode_png, write_tree

NETWORK = "--network {model_layers} --network-name compact"

# Maps command lines to a glob pattern for their expected output.
COMMANDS = {
    f"pca {{image_files}} 16 2 {{out}} {NETWORK} --stamp 20240101_120000": "results_16_2_20240101_120000/_SUCCESS",
    f"svd {{image_files}} 16 2 {{out}} {NETWORK} --components 3 --tolerance 1e-6": "pca_16_2_*.csv/part-*",
    f"sweep {{image_files}} 3 {{out}} {NETWORK}": "report_16_3_*.csv",
    "decode {image_files} {out}": "outcome=quarantined/part-*",
    f"featurize {{image_files}} {{out}} {NETWORK}": "outcome=accepted/part-*",
    f"refresh {{image_files}} {{image_uploads}} {{out}} {NETWORK} --buckets 2": "rows/bucket=1/part-*",
    f"project {{image_files}} {{out}} {NETWORK} --axes {{saved_axes}} --basis compact": "outcome=accepted/part-*",
    f"train {{image_files}} {{out}}/a {NETWORK}; "
    f"classify {{image_files}} {{out}}/b {NETWORK} --model {{out}}/a/model": "b/predictions/part-*",
    "validate {feature_vectors} {out} --width 128": "outcome=quarantined/part-*",
    "fit {feature_vectors} {out}/a --width 128; export-scores {feature_vectors} {out}/b --axes {out}/a": "b/part-*.csv",
    "tsne {feature_vectors} {out} --width 128": "part-*.csv",
    "export-points {projected_points} {out}": "part-*.parquet",
    "export-reports {run_reports} {out}": "part-*.csv",
    "query class_legend {data} {out}": "part-*.parquet",
    "audit {image_files} {out}": "part-*.parquet",
    "runs {run_artifacts} {out}/a; list-store {out}/a {out}/b.parquet": "b.parquet/part-*",
    "gather {run_artifacts} {out}": "rows/*/part-*",
    "scalability {run_artifacts} {out} --nb-workers 3": "series/series=by_images/part-*",
    "planes {run_artifacts} {out} --plane 1 0 --xlim -300 400": "legends/part-*",
    f"stream-features {{image_uploads}} {{out}} {NETWORK}": "features/batch=0/outcome=quarantined/part-*",
    f"train {{image_files}} {{out}}/a {NETWORK} --all-images; "
    f"stream-classes {{image_uploads}} {{out}}/b {NETWORK} --model {{out}}/a/model": "b/predictions/batch=0/*/part-*",
    "stream-catalog {image_uploads} {out}": "catalog/rows/*/part-*",
    "stream-windows {image_uploads} {out}": "windows/rows/*/part-*",
    "stream-positions {feature_vectors} {out} --axes {saved_axes} --basis archive": "positions/rows/*/part-*",
    "stream-axes {feature_vectors} {out} --width 128": "axes/part-*",
    "stream-timings {run_artifacts} {out}": "summary/rows/*/part-*",
}


@pytest.mark.parametrize("lines", COMMANDS, ids=lambda lines: lines.split()[0])
def test_command_writes_expected_output(spark, odd_dir, tmp_path, lines):
    paths = {name: table_path(odd_dir, name) for name in SCHEMAS}
    for command in lines.split(";"):
        args = cli.parse_args(
            [arg.format(out=tmp_path, data=odd_dir, **paths) for arg in command.split()]
        )
        args.job(spark, args)
    assert list(tmp_path.glob(COMMANDS[lines]))


@pytest.mark.parametrize("result", ["", "/photos/", "/photos/../photos"])
def test_rejects_output_path_that_would_overwrite_input(spark, tmp_path, result):
    input_dir = write_tree(
        tmp_path / "photos", {"a.jpg": encode_png(make_noise_image(2, 2))}
    )
    args = cli.parse_args(["decode", input_dir, f"{tmp_path}{result}"])
    with pytest.raises(ValueError, match="would remove the input"):
        args.job(spark, args)
    assert (tmp_path / "photos" / "a.jpg").exists()
