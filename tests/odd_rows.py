"""A small dataset of edge-case rows. All names, texts and corrupted files are synthetic."""

from datetime import datetime, timedelta
from math import inf, nan

import numpy as np

from tests.pictures import make_noise_image, encode_png
from tests.tables import copy_models, write_rows

# 02:30 on this date falls in the daylight saving gap of the test session's time zone.
START_TIME = datetime(2024, 3, 10, 2, 30, 15, 999_999)

LABELS = [
    "pear",
    "Pear",
    "pear ",
    "x_10",
    "x_2",
    "a;b",
    "a%20b+c",
    "0042",
    "mûre",
    "mûre",
    "～",
    "\U0001f350",
]

PATHS = [
    *(f"store://b/data_16/{label}/img.jpg" for label in LABELS),
    "store://b/data_16/pear/deeper/img.jpg",
    'store://b/data_16/pear/ say "cheese" \\.jpg',
    "store://b/data_16/loose.jpg",
    "store://b/data_016/pear/1.jpg",
    "store://b/data_016/pear/2.jpg",
    "store://b/data_016/pear/3.jpg",
    "store://b/data_4/pear/alone.jpg",
    "store://b/data_1234567890/pear/img.jpg",
    "store://b/rootless.jpg",
]

SKIPPED_PATHS = [
    "store://b/data_16/pear/img.JPG",
    "store://b/data_16/pear/img.jpeg",
    "store://b/data_16/pear/img.jpg\n",
    "store://b/data_16/pear/_img.jpg",
    "store://b/data_16/.cache/img.txt",
    "store://b/data_2/notes.txt",
    "store://_b/data_16/pear/img.jpg",
]


def _timestamp_after(minutes):
    return START_TIME + timedelta(minutes=minutes)


def _generate_png(seed):
    return encode_png(
        make_noise_image(5 + seed % 7, 4 + seed % 5, (3, 1, 4, 2)[seed % 4], seed)
    )


def _image_files():
    contents = {
        path: _generate_png(seed) for seed, path in enumerate(PATHS + SKIPPED_PATHS)
    }
    contents["store://b/data_16/pear/twin.jpg"] = _generate_png(0)
    contents["store://b/data_16/pear/empty.jpg"] = b""
    contents["store://b/data_8/pear/junk.jpg"] = b"not a picture"
    contents["store://b/data_8/pear/cut.jpg"] = _generate_png(1)[:-5]
    return [
        (path, _timestamp_after(i // 2), len(data), data)
        for i, (path, data) in enumerate(contents.items())
    ]


def _image_uploads():
    path_template = "store://b/data_16/plum/%s.jpg"
    events = [
        (PATHS[0], "put", 0, _generate_png(50)),
        (PATHS[1], "put", 90, _generate_png(51)),
        (PATHS[2], "delete", 90, None),
        (PATHS[3], "delete", -90, None),
        (PATHS[4], "put", 90, _generate_png(4)),
        (PATHS[5], "put", 90, None),
        (PATHS[6], "put", 90, b"not a picture"),
        ("store://b/data_16/pear/empty.jpg", "put", -1, _generate_png(52)),
        ("store://b/data_8/pear/junk.jpg", "put", 90, _generate_png(53)),
        (path_template % "gone", "delete", 30, None),
        (path_template % "gone", "put", 29, _generate_png(54)),
        (path_template % "tied", "delete", 30, None),
        (path_template % "tied", "put", 30, _generate_png(55)),
        (path_template % "unknown", "delete", 3000, None),
        (path_template % "_hidden", "put", -90_000, _generate_png(56)),
        ("store://b/data_16/loose.png", "put", 5, _generate_png(57)),
    ]
    rows = [
        (
            event_id,
            path,
            event_type,
            _timestamp_after(minutes),
            _timestamp_after(minutes + (0, 10, 11)[event_id % 3]),
            content,
        )
        for event_id, (path, event_type, minutes, content) in enumerate(events, 1)
    ]
    return rows + rows[::-3]


def _image_frames():
    shapes = [
        (1, 1, 1),
        (3, 5, 3),
        (2, 9, 4),
        (224, 224, 3),
        (2, 470, 1),
        (300, 3, 3),
        (7, 7, 3),
    ]
    paths = [PATHS[0], PATHS[-1], None, "", PATHS[1], PATHS[-3], PATHS[-3]]
    frames = [
        (path, *shape, make_noise_image(*shape, seed).tobytes())
        for seed, (path, shape) in enumerate(zip(paths, shapes))
    ]
    frames += [
        (PATHS[-2], 4, 4, 3, b"\xff" * 48),
        (PATHS[0], -1, -1, 1, b"\0"),
        (PATHS[0], 0, 3, 3, b""),
        (PATHS[0], 2, 2, 2, bytes(8)),
        (PATHS[0], 2, 2, 3, bytes(11)),
        (PATHS[0], 2, 2, 3, None),
        (PATHS[0], None, 2, 3, bytes(12)),
        (PATHS[0], 2**31 - 1, 2**31 - 1, 4, bytes(4)),
    ]
    return [(frame_id, *frame) for frame_id, frame in enumerate(frames)]


def _feature_vectors():
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(90, 128)) * np.linspace(3, 0.2, 128) + rng.normal(size=128)
    ).clip(0)
    vectors[:, 5], vectors[:, 9], vectors[7], vectors[11] = 0, 0.1, 0, vectors[10]
    vectors[13] *= 30
    vectors[7, 9] = vectors[13, 9] = 0.1
    valid_vectors = vectors.tolist()
    invalid_vectors = [
        None,
        [],
        valid_vectors[0][:127],
        valid_vectors[0] + [1.0],
        *([*pair, *valid_vectors[0][2:]] for pair in _invalid_score_pairs()),
    ]
    labels = [*LABELS[:4], None, "", LABELS[-1]]
    paths = [*PATHS, None, "", " padded ", "two\nlines"]
    rows = [
        (
            i - 3,
            paths[i % len(paths)],
            labels[i % len(labels)],
            _timestamp_after(700 * (i % 9)),
            features,
        )
        for i, features in enumerate(valid_vectors + invalid_vectors)
    ]
    duplicate_rows = [
        (200 + i, "store://b/data_3/a/b.jpg", "copies", START_TIME, valid_vectors[1])
        for i in range(3)
    ]
    collinear_rows = [
        (300 + i, None, "line", START_TIME, valid_vectors[2 + i % 2]) for i in range(4)
    ]
    return [
        *rows,
        *duplicate_rows,
        *collinear_rows,
        (400, None, "lonely", _timestamp_after(-9000), valid_vectors[4]),
    ]


def _invalid_score_pairs():
    return [[None, 1.0], [1.0, nan], [inf, 1.0], [1.0, -inf], [nan, None]]


def _feature_maps():
    maps = (
        np.random.default_rng(1).normal(size=(5, 7, 7, 2048))
        * np.arange(1, 6)[:, None, None, None]
        - 2
    ).clip(0)
    valid_maps = maps.tolist()
    first_map, (first_cell, second_cell, *other_cells), other_rows = (
        valid_maps[0],
        valid_maps[0][0],
        valid_maps[0][1:],
    )
    invalid_maps = [
        None,
        [],
        other_rows,
        [None, *other_rows],
        [[None, second_cell, *other_cells], *other_rows],
        [[first_cell[1:], [0.0, *second_cell], *other_cells], *other_rows],
        [first_map[0][1:], [first_cell, *first_map[1]], *first_map[2:]],
        *(
            [[[*pair, *first_cell[2:]], second_cell, *other_cells], *other_rows]
            for pair in _invalid_score_pairs()[:3]
        ),
    ]
    activations = [
        *valid_maps,
        valid_maps[0],
        np.zeros_like(maps[0]).tolist(),
        *invalid_maps,
    ]
    return [
        (i, (None, *PATHS)[i], feature_map) for i, feature_map in enumerate(activations)
    ]


def _projected_points():
    rng = np.random.default_rng(2)
    paths = [*PATHS, None, "", "no slashes"]
    rows = [
        (1, i, paths[i % len(paths)], (rng.normal(size=4) * 200).tolist())
        for i in range(400)
    ]
    rows += [
        (2, i, path, [-scores[0], scores[1] + 1e-5]) for _, i, path, scores in rows[:12]
    ]
    rows += [
        (3, i, PATHS[i % 2], scores)
        for i, scores in enumerate([None, [], [1.0], *_invalid_score_pairs()])
    ]
    rows += [
        (3, 20, PATHS[0], [nan, 1.0, 2.0, 3.0]),
        (3, 21, PATHS[1], [1.0, 2.0, 3.0]),
    ]
    rows += [(4, i, PATHS[i % 2], [0.5, 0.25]) for i in range(6)]
    boundary_scores = [
        [170.0, -300.0],
        [420.0, 400.0],
        [420.5, 0.0],
        [-10.0, -0.0],
        [-1e-9, 9.999],
        [1e25, 1.0],
    ]
    rows += [
        (5, 2**40 * i, PATHS[i // 3], scores)
        for i, scores in enumerate(boundary_scores)
    ]
    rows += [
        (6, i, "store://b/t/one/%d.jpg" % i, [float(i == 0) * 99, i / 64])
        for i in range(40)
    ]
    rows += [(7, i, None, [float(i), 1.0]) for i in (0, 1, 3)]
    rows += [(8, 0, "store://b/t/one/0.jpg", [-99.0, 0.0])]
    return rows + rows[::17]


def _run_manifests():
    return [
        (7, 0, PATHS[0]),
        (7, 0, PATHS[0]),
        (7, 2, PATHS[2]),
        (7, 3, ""),
        (1, 0, "overruled"),
        (9, 0, PATHS[0]),
    ]


def _run_reports():
    runs = [
        *((16, 1, elapsed) for elapsed in (10.0, 10.0, 12.0, 15.0, 18.0, 40.0)),
        *((16, 2, elapsed) for elapsed in (8.0, 8.0, 12.0)),
        *((size, 3, 0.1) for size in (16, 32, 64)),
        *((32, 1, elapsed) for elapsed in (20.0, None, nan, inf, -1.0, 0.0)),
        (64, 2, 30.0),
        (2**31 - 1, 4, 5.0),
        (2**31 - 1, 4, 50.0),
        (128, 0, 1.0),
        (256, None, 1.0),
        (None, 5, 1.0),
        (-1, 6, 1.0),
    ]
    rows = [
        (i, *run, None if i == 4 else _timestamp_after(i // 2))
        for i, run in enumerate(runs)
    ]
    return rows + rows[:6:5] * 2


def _run_artifacts():
    header = ";nb_images;nb_slaves;elapsed"
    elapsed_values = [
        "1,5",
        "nan",
        "NaN",
        "inf",
        "1e999",
        "",
        " 1.5",
        "1.5d",
        "0x10",
        "+1",
        "1.5e-3",
        "-2",
        '"7.25"',
    ]
    malformed_lines = "7;1.5\n8;1;2;a;b\n9.0;1;2;a\n10;nan;2;a\n11;1;;a\n12;1,5;2;a\n99999999999999999999;1;2;a\n"
    wide_format_lines = "".join(
        f"{i};{170 + 50 * i};-1.5e2;{path}\n"
        for i, path in enumerate(PATHS)
        if ";" not in path
    )
    bodies = {
        "report_16_1_20240310_023015.csv": f"{header}\n0;16;1;12.5\n",
        "report_016_1_20240310_023015.csv": f"{header}\r\n0;16;1;12.5\r\n\r\n0;16;1;12.5",
        "report_16_2_20240230_000000.csv": ';elapsed;note;nb_slaves;nb_images\n0;9.5;"warm; ""twice""";2;32\n',
        "report_16_2_20240101_000060.csv": f"{header}\n"
        + "".join(f"0;16;2;{value}\n" for value in elapsed_values),
        "report_16_3_20240101_240000.csv": f"{header}\n0;2147483648;1;1\n0;16.0;1;1\n0;-5;007;1\n0;16\n \n{header}\n",
        "report_1234567890_1_20240101_000000.csv": ";nb_images;elapsed\n0;16;3.5\n",
        "report_.csv": f"{header}\n0;64;1;30;extra\n",
        "report_é.csv": "",
        "report_64_1_20240229_235959.csv": None,
        "report_64_2_20240101_000000.csv": header,
        "report_16_1_20240101_000000.csv.bak": f"{header}\n0;16;1;1\n",
        "Report_16_1_20240101_000000.csv": f"{header}\n0;16;1;1\n",
        "old/report_16_1_20240310_023015.csv": f"{header}\n0;16;1;é\n",
        "report_folder.csv/notes.csv": f"{header}\n0;16;1;1\n",
        "pca_16_1_20240310_023015.csv": f';F1;F2;Path\n{wide_format_lines}{malformed_lines}5;1;2;"{PATHS[5]}"\n6;1;2;\n6;1;2;\n',
        "old/pca_vector.csv": f";pcaFeatures;Path\r\n0;[1.5,-2];{PATHS[0]}\r\n1;[1,2,3];a\r\n2;[1, 2];a\r\n3;[1,];a",
        "pca_32_1_20240101_000000.csv": ";F1;F2;F3;Path\n0;1;2;3;a\n",
        "pca_empty.csv": "",
        "pca_binary.csv": None,
        "maps/result.csv": ";tsne1;tsne2;label\n0;1.5;2.5;003\n1;1;2;\n2;x;2;1\n",
        "wide/result.csv": ";F1;F2;Path\n0;1;2;a\n",
        "results_16_1_20240310_023015/part-0.parquet": None,
        "results_16_1_20240310_023015/_SUCCESS": "",
        "results_8_1_20240101_000000/part-0.parquet": None,
        "results_8_1_20240101_000000/deeper/_SUCCESS": "",
        "results_4_1_20240101_000000.csv": "",
    }
    return [
        (f"store://b/{name}", _timestamp_after(i), body)
        for i, (name, body) in enumerate(bodies.items())
    ]


def write_edge_case_tables(output_dir, data_dir):
    """Write the edge-case tables to ``output_dir``, copy the models from ``data_dir``, and return the output path."""
    tables = {
        "image_files": _image_files(),
        "image_uploads": _image_uploads(),
        "image_frames": _image_frames(),
        "feature_vectors": _feature_vectors(),
        "feature_maps": _feature_maps(),
        "projected_points": _projected_points(),
        "run_manifests": _run_manifests(),
        "run_reports": _run_reports(),
        "run_artifacts": _run_artifacts(),
    }
    for name, rows in tables.items():
        write_rows(output_dir, name, rows)
    copy_models(data_dir, output_dir)
    return str(output_dir)
