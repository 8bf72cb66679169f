"""Small edge-case input tables. All data is synthetic, including the corrupt files and service responses."""

import hashlib
import random
import struct
import zipfile

import numpy as np

from incident_lake.settings import LANDING_PREFIX, IMAGE_PREFIX, Rendering
from tests.helpers import at, encode_png, make_zip

COORDINATES = [(f"-{10 + i}.500000", f"-{40 + i}.250000") for i in range(24)]


def incidents() -> list[dict]:
    choice = random.Random(1).choice
    edge_case_coordinates = [
        ("-10,5", " -40,25\t"),
        ("-1.05e1", "-40,2500004"),
        ("- 10,5\xa0", "-0.040,25"),
        ("-0,0000004", "0"),
        ("-0", "+0,0"),
        ("85.0511", "-180"),
        ("85.05110001", "10"),
        ("1", "180.0000001"),
        (None, "1"),
        ("", None),
        ("NaN", "-inf"),
        ("1,2,3", "5"),
        ("12.", ".5"),
        ("1e400", "1"),
        ("0x1p2", "1d"),
        ("7,0000005", "-7,0000005"),
    ]
    values_by_column = {
        "id": [None, 1, 2, 3, 7, 7, 8],
        "classificacao_acidente": [
            None,
            "",
            " NA ",
            "N/A",
            " N/A",
            "\xa0",
            "Sem Vítimas",
            "SEM VÍTIMAS ",
            "Nenhuma",
            "Ilesos",
            "Sem feridos",
            "Com Vítimas Fatais",
            "Vítima FATAL",
            "mortos",
            "Com Vítimas Feridas",
        ],
        "horario": [
            None,
            "00:00:00",
            "5:59:59",
            "06:0:0",
            "12:00:00",
            "17:59:59",
            "22:59:59",
            "23:00:00",
            "24:00:00",
            "10:60:00",
            "10:00:60",
            " 10:00:00",
            "10:00:00\n",
            "10:00",
            "١٠:00:00",
        ],
        "dia_semana": [
            None,
            "SÁBADO",
            "sabado",
            "domingo ",
            "Domingo",
            "segunda-feira",
            "nan",
            "sa\u0301bado",
        ],
        "uf": [
            None,
            "SP",
            "sp",
            " SP",
            "AC",
            "DF",
            "RS",
            "BA",
            "NA",
            "Desconhecido",
            "ＳP",
            "😀",
        ],
        "causa_acidente": [
            None,
            "Pedestre na pista",
            "ÁLCOOL",
            "álcool",
            "x" * 5000 + "\nsono",
            "Não guardar",
            "?",
        ],
        "tracado_via": [
            None,
            "Reta;Curva",
            "CURVA",
            "Carreta",
            "Ponte;Rotatória",
            "Cruzamento",
            "Viaduto",
            "Túnel",
        ],
        "tipo_acidente": [None, "Queda", "Choque", "null", "Capotamento"],
        "caminho_imagem": [
            None,
            "",
            "  ",
            "NA",
            " NA ",
            " maps/roads.png\t",
            "maps/cut.png",
            "maps/none.png",
            "maps/green.png",
        ],
    }
    rows = []
    for i in range(400):
        latitude, longitude = choice(
            [COORDINATES[0], choice(COORDINATES[:20]), choice(edge_case_coordinates)]
        )
        row = {column: choice(values) for column, values in values_by_column.items()}
        export_no = choice([1, 2, 2, 2, 2, 2, 2, 5, 9])
        rows.append(
            row | {"latitude": latitude, "longitude": longitude, "export_no": export_no}
        )
    rows += [{"export_no": 4}, rows[0]]
    return [
        row | {"source_row": 5000 - 3 * i, "received_at": at(i)}
        for i, row in enumerate(rows)
    ]


def make_request(
    coordinate: tuple[str, str], render_settings: Rendering = Rendering(), **overrides
) -> dict:
    key = ",".join(coordinate)
    return {
        "request_key": hashlib.sha256(
            f"{key}|{render_settings.signature}".encode()
        ).hexdigest(),
        "coordinate_key": key,
        "latitude": coordinate[0],
        "longitude": coordinate[1],
        "render_signature": render_settings.signature,
        "occurrences": 4,
        "present_in_current_csv": 1,
        "status": "PENDING",
        "attempts": 0,
        "created_at": "2026-01-01T00:00:00Z",
        "updated_at": "2026-02-01T00:00:00Z",
    } | overrides


def request_ledger() -> list[dict]:
    uploaded = {
        "status": "UPLOADED",
        "attempts": 1,
        "content_type": "image/png",
        "http_status": 200,
    }
    states = [
        {"first_source_row": None},
        {"first_source_row": None, "status": "PROCESSING", "attempts": 1},
        {
            "status": "FAILED",
            "attempts": 2,
            "http_status": 500,
            "error": ' a; "b"\r\nc\\" \n',
        },
        {"first_source_row": 2, "error": "only\ra carriage return"},
        {"status": "FAILED", "attempts": 1, "http_status": 404, "error": ""},
        {},
        {"status": "processing"},
        {"status": "PROCESSING", "attempts": 3},
        {"status": "PROCESSING", "present_in_current_csv": 0},
        {"status": "FAILED", "attempts": 5},
        uploaded | {"object_key": f"{IMAGE_PREFIX}/a.png", "etag": "x"},
        uploaded
        | {
            "object_key": f"{IMAGE_PREFIX}/a.png",
            "etag": "y",
            "present_in_current_csv": 0,
        },
        uploaded | {"object_key": f"{IMAGE_PREFIX}/a.png"},
        uploaded | {"object_key": f"{IMAGE_PREFIX}/empty.png"},
        uploaded | {"object_key": f"{LANDING_PREFIX}/plain.zip"},
        uploaded,
        uploaded,
        {},
    ]
    rows = [
        make_request(COORDINATES[i], first_source_row=i) | state
        for i, state in enumerate(states)
    ]
    zoomed_out = make_request(COORDINATES[0], Rendering(zoom=15), status="PROCESSING")
    return [*rows, make_request(COORDINATES[23], first_source_row=99), zoomed_out]


def fetch_responses() -> list[dict]:
    responses = [
        (0, 1, 500, None, None),
        (0, 1, 200, " Image/PNG ; q=1", '"tag"'),
        (1, 1, 200, "image/png", None),
        (1, 2, 404, "image/png", None),
        (1, 3, 304, "image/jpg", None),
        (2, 3, 200, "text/html", None),
        (3, 1, 200, "image/jpeg", 'W/"weak"'),
        (4, 2, None, "image/png", None),
        (5, 1, 429, None, None),
        (5, 3, None, None, None),
        (6, 1, 403, ";", None),
        (6, 2, 200, None, None),
        (6, 4, 200, "image/png", None),
        (22, 1, 401, None, None),
    ]
    rows = [
        {
            "response_id": i,
            "request_key": make_request(COORDINATES[coordinate_index])["request_key"],
            "attempt": attempt,
            "http_status": status,
            "content_type": content_type,
            "etag": etag,
            "body_text": [None, "", "😀;" * 300][i % 3],
            "responded_at": at(59.999999 * i),
        }
        for i, (coordinate_index, attempt, status, content_type, etag) in enumerate(
            responses
        )
    ]
    burst = [
        rows[-1] | {"response_id": 100 + i, "responded_at": at(6000 + i / 10)}
        for i in range(301)
    ]
    return rows + burst + rows[:3] + [rows[1]] * 150


def stored_objects() -> list[dict]:
    sizes = {
        f"{IMAGE_PREFIX}/a.png": 9,
        f"{IMAGE_PREFIX}/empty.png": 0,
        f"{IMAGE_PREFIX}/stray.png": 0,
        f"{IMAGE_PREFIX}-old/a.png": 1,
        f"{LANDING_PREFIX}/plain.zip": 1,
        f"{LANDING_PREFIX}/page.zip": 15,
        f"{LANDING_PREFIX}/page.zip.bak": 15,
    }
    return [
        {"object_key": key, "size_bytes": size, "etag": "x", "modified_at": at(0)}
        for key, size in sizes.items()
    ]


def downloads() -> list[dict]:
    csv = 'id;Latitude ;LON\n1;-10,5;-40,25\n\n2;"-3,1";7\n3;x;1\n4;-3.1\n5;-3.10;7;surplus\n'.encode()
    valid_zip = make_zip({"dados/a.csv": csv, "leia.txt": b"?", "pasta.csv/": b""})
    stored_zip = make_zip({"b.csv": csv}, zipfile.ZIP_STORED)
    central_dir_offset = stored_zip.index(b"PK\x01\x02")
    multi_csv_zip = make_zip(
        {
            "novo/c.csv": "lat,lng,região\r\n-11.5,-41.25,é\r\n".encode("latin-1"),
            "velho/C.CSV": b"x\n",
        }
    )
    files = [
        ("plain.zip", None, valid_zip),
        ("again/plain.zip", " ", valid_zip),
        ("PLAIN.ZIP", " A.CSV\t", valid_zip),
        ("plain.zip", None, b""),
        ("plain.tmp", None, valid_zip),
        ("failed.zip", None, None),
        ("cut.zip", None, valid_zip[:-30]),
        ("page.zip", None, b"<!doctype html>"),
        ("hollow.zip", None, make_zip({})),
        ("nested.zip", "", make_zip({"inner.zip": valid_zip})),
        ("two.zip", None, multi_csv_zip),
        ("two.zip", "novo/c.csv", multi_csv_zip),
        ("two.zip", "NOVO\\c.csv", multi_csv_zip),
        ("two.zip", "d.csv", multi_csv_zip),
        ("blank.zip", None, make_zip({"e.csv": b""})),
        ("sum.zip", None, stored_zip.replace(b"surplus", b"SURPLUS")),
        (
            "huge.zip",
            None,
            stored_zip[: central_dir_offset + 24]
            + struct.pack("<I", 600 << 20)
            + stored_zip[central_dir_offset + 28 :],
        ),
        ("html.zip", None, make_zip({"a.csv": b"  <HtMl>"})),
        (
            "late.zip",
            None,
            make_zip({"late.csv": b"lat|lon\n1|2\n" + b"\n" * 70_000 + b"<html>|3\n"}),
        ),
        (
            "escape.zip",
            None,
            make_zip({"../../relatório #1 100%.csv": b"sem;lugar\n1;2\n"}),
        ),
    ]
    time_offsets = [5, 5, 1]
    return [
        {
            "download_id": i,
            "file_name": name,
            "requested_member": member,
            "content": content,
            "downloaded_at": at(time_offsets[i] if i < len(time_offsets) else 10 + i),
        }
        for i, (name, member, content) in enumerate(files)
    ]


def _make_file_rows(contents: list[bytes]) -> list[dict]:
    return [
        {
            "file_id": 50 - i,
            "file_name": f"{i}.csv",
            "arrived_at": at(i),
            "content": content,
        }
        for i, content in enumerate(contents)
    ]


def incident_files() -> list[dict]:
    text = (
        'uf;"id";extra;classificacao_acidente;causa_acidente\r\nSP;007;x;Sem Vítimas;"a;""b""\r\nsono"\r\n\r\n'
        f'"NA";1234567890123456789;;"";{"é" * 200_000}\nRJ;1;2;3;4;surplus\n RJ ; 5\n""\nMG;-3;;Ilesos'
    )
    with_bom = text.encode("utf-8-sig")
    return _make_file_rows(
        [
            with_bom,
            with_bom,
            text.encode(),
            text.encode("latin-1"),
            b"",
            b"id;uf\n",
            b"ID;uf\n1;AC\n",
        ]
    )


def location_files() -> list[dict]:
    prefix = b"id;lat;lon;nota\nroads;1,5;2;"
    multibyte_at_boundary = (
        prefix + b"x" * (65_535 - len(prefix)) + "😀\ngreen;3;4\n".encode()
    )
    return _make_file_rows(
        [
            multibyte_at_boundary,
            prefix + b"x" * 70_000 + b"\n\xe9;5;6\n",
            b"id,lat,lon\n1,2,3\n\xc3",
            b"",
            b"x\n<!DOCTYPE html>",
            b'\xef\xbb\xbf"a;b;c",id,latitude,longitude\r\n,cut,"-0,0",1e1\r\n\r\n'
            b",,8,9,surplus\r\n,none,NaN,1e999\r\n,roads",
            b"id\tLATIT\xdaDE\t L.n.g\tlat\tlon\nroads\t0\t0\t\xa07\t7\nflat\t0\t0\t0\t10\nflat\t\t\t9\t9\n",
            "id|lat|ＬＡＴ|longitude\n1|2|3|4\n".encode(),
            b"id\n1,2,3\n",
            b"id,lat;lon\n",
            b"id,lat,lon\nnone,11,12\n",
        ]
    )


def make_street_map() -> np.ndarray:
    """Draw a light map with a horizontal orange road, a vertical pink road, a building and a park."""
    pixels = np.full((90, 120, 3), (241, 238, 228), np.uint8)
    pixels[40:46], pixels[:, 70:75] = (250, 170, 130), (240, 160, 175)
    pixels[5:22, 5:25], pixels[60:80, 90:110] = (215, 212, 208), (150, 210, 120)
    return pixels


def map_images() -> list[dict]:
    noise = np.random.default_rng(2).integers(0, 256, (31, 45, 4), dtype=np.uint8)
    roads_png = encode_png(make_street_map(), range(5))
    green_png = encode_png(np.full((3, 5, 3), (30, 90, 30), np.uint8))
    flat_png = encode_png(np.full((20, 20), 90, np.uint8))
    files = {
        "maps/roads.png": roads_png,
        "copy/roads.png": roads_png,
        "maps/cut.png": roads_png[:-5],
        "maps/green.png": green_png,
        "mapas/mapa_7.png": encode_png(noise, (4, 3, 1)),
        "mapas/mapa_8.png": b"",
        "page.html": b"<html>",
        "grey.v2.png": encode_png(noise[..., 0] // 4, (2, 1)),
        "thin": encode_png(noise[:, :1, :3], (3,)),
        "palette.png": encode_png(noise[..., 1] % 5, (2,), palette=noise[0, :5, :3]),
        "image_lab/raw/roads.png": roads_png,
        "image_lab/raw/green.png": green_png,
        "image_lab/raw/cut.png": roads_png[:60],
        "image_lab/raw/flat.png": flat_png,
        "image_lab/raw/1.png": roads_png[:40] + b"?" + roads_png[41:],
    }
    return [
        {"file_path": path, "modified_at": at(0), "content": content}
        for path, content in files.items()
    ]


def line_segments() -> list[dict]:
    randrange = random.Random(3).randrange
    segments_by_image = {
        "roads": [
            (0, 10, 99, 10),
            (99, 30, 0, 30),
            (0, 31, 99, 31),
            (5, 5, 5, 5),
            (0, 0, 0, 50),
            (400, 9, 400, 1),
        ],
        "edge": [
            (0, 300, 10, 300),
            (390, 290, 400, 300),
            (401, 0, 401, 9),
            (200, 200, 200, 200),
            (0, 0, 1, -1),
        ],
        "wrap": [
            (0, 5, 100, 6),
            (0, 6, 100, 5),
            (0, 100, 100, 101),
            (0, 101, 100, 100),
            (0, 5, 100, 6),
        ],
        "green": [(7, 7, 7, 7)],
        "crowded": [
            (randrange(400), randrange(300), randrange(400), randrange(300))
            for _ in range(300)
        ],
    }
    flattened = [
        (image_id, endpoints)
        for image_id, segments in segments_by_image.items()
        for endpoints in segments
    ]
    return [
        {
            "segment_id": 2 * i,
            "image_id": image_id,
            **dict(zip(("x1", "y1", "x2", "y2"), endpoints)),
        }
        for i, (image_id, endpoints) in enumerate(flattened)
    ]


def training_vectors() -> list[dict]:
    rng = random.Random(4)
    rows = []
    for i in range(150):
        features = [
            float(rng.randrange(2)),
            3.0,
            rng.randrange(-4, 5) / 4,
            rng.randrange(1, 40) / 8,
        ]
        features = [1.0, 3.0, -0.0, 2.0] if i % 3 == 0 else features
        label = int(rng.random() < 0.45 + 0.4 * features[0])
        rows.append(
            {
                "row_id": 100 - i,
                "label": label,
                "features": [*features, 1 - features[0], -features[3]],
            }
        )
    return rows


def model_scores() -> list[dict]:
    cases_by_model = {
        "ties": [
            (0, 0.37),
            (1, 0.37),
            (1, 0.5),
            (0, 0.5),
            (1, 0.3),
            (0, 0.0),
            (0, -0.0),
            (1, 1.0),
            (1, 1.0),
            (0, 0.7),
        ],
        "only ones": [(1, 0.9), (1, 0.8)],
        "only zeros": [(0, 0.1), (0, 0.9)],
        "constant": [(0, 0.2)] * 15 + [(1, 0.2)],
        "halves": [(1, 0.9)] + [(1, 0.1)] * 15,
        "unusable": [
            (None, 0.5),
            (2, 0.5),
            (1, None),
            (1, -1.0),
            (0, 1.5),
            (0, float("nan")),
        ],
    }
    flattened = [
        (model, *case) for model, cases in cases_by_model.items() for case in cases
    ]
    return [
        {
            "case_id": 1,
            "model_name": model,
            "fold": [None, 1, 2][i % 3],
            "label": label,
            "score": score,
            "scored_at": at(i - 3),
        }
        for i, (model, label, score) in enumerate(flattened)
    ]


def forest_nodes() -> list[dict]:
    nodes = [
        (1, "tabular", 1, 0, "uf_SP", 0.5, 2, 3, 70, 40),
        (2, "tabular", 1, 1, "tipo_acidente_Queda", 0.0, 4, 5, 66, 14),
        (3, "tabular", 1, 1, "uf_AC", None, None, None, 4, 26),
        (4, "tabular", 1, 2, None, None, None, None, 60, 1),
        (5, "tabular", 1, 2, None, None, None, None, 6, 13),
        (6, "tabular", 2, 0, None, None, None, None, 5, 5),
        (7, "maps", 1, 0, "prop_vegetacao", 0.25, 8, 9, 12, 9),
        (8, "maps", 1, 1, "never_seen", -1.0, 10, 11, 12, 4),
        (9, "maps", 1, 1, None, None, None, None, 0, 5),
        (10, "maps", 1, 2, None, None, None, None, 3, 1),
        (11, "maps", 1, 2, None, None, None, None, 9, 3),
        (12, "stump", 1, 0, None, None, None, None, 63, 37),
    ]
    columns = "node_id model_name tree_no node_depth feature_name threshold left_id right_id negatives positives"
    return [dict(zip(columns.split(), node)) for node in nodes]


def tables() -> dict[str, list[dict]]:
    builders = (
        incidents,
        request_ledger,
        fetch_responses,
        stored_objects,
        downloads,
        incident_files,
        location_files,
        map_images,
        line_segments,
        training_vectors,
        model_scores,
        forest_nodes,
    )
    return {builder.__name__: builder() for builder in builders}
