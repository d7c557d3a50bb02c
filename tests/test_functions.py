"""Tests for row-level column expressions, using hand-written examples."""

import re
import unicodedata

import pyarrow as pa
import pytest

from stocksieve.functions import codes, descriptions, text


def evaluate(spark, function, values):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.string())}))
    return [row[0] for row in df.select(function("value")).collect()]


EXAMPLES = {
    text.strip: {"\xa0\t a b\n": "a b", " ": "", None: None},
    text.is_filled: {
        "x": True,
        "\N{ZERO WIDTH SPACE}": True,
        "\xa0": False,
        None: False,
    },
    text.normalize: {
        'Válvula — "A"  ½': "valvula a 12",
        "ﬁltro™": "filtrotm",
        "ß Ø ł Ñ º": "n o",
        "a\t\r\nb\xa0c": "a b c",
        "🔧": "",
        None: None,
    },
    text.fold: {"DIÁMETRO": "diametro", "Größe ½": "große ½", None: None},
    text.unify_separators: {
        "a; b- c//d": "a,b,c,d",
        "-a , b-": "a,b",
        "x - / y": "x,,y",
    },
    text.order_free_key: {"b;Ñ;a;A": "A,a,b,Ñ", "a; b;": ", b,a", "": "", None: None},
    text.canonical_key: {"Piñón; 1½ - / X": ",112,pinon,x", " - ": None, None: None},
    text.header_form: {" Descripción  (LARGA) ": "descripcion larga", None: ""},
    text.words: {
        "Tubo 1/2 a_b Ñu x² 泵水": ["tubo", "a_b", "ñu", "x²", "泵水"],
        "-": [],
    },
    codes.clean_code: {"10.0": "10", "10.05": "105", "43.0.0 ": "43", "1 .0": "1"},
    codes.master_code: {" 10.0\t": "10", "1 .0": "1 "},
    codes.usable_code: {" .0 ": None, "007": "007"},
    codes.product_code: {
        " 007 - Tubo": "007",
        "12.0": "12",
        "3M cinta": None,
        None: None,
    },
    codes.template_entries: {" a ;; b;\xa0": ["a", "b"], "": []},
    descriptions.product_text: {
        "12345678 - Equipos médicos": "Equipos médicos",
        "A-B-C": "C",
        "Equipos medicos": "medicos",
        "12345678": "12345678",
        "12345678 -": "",
        None: "",
    },
    descriptions.description_start: {" bomba , color: rojo": "bomba", None: ""},
    descriptions.attribute_pieces: {
        "bomba, color: rojo,peso:2:3, x": [" color: rojo", "peso:2:3"]
    },
    descriptions.piece_value: {"peso: 2:3 ": "2:3", "peso:": ""},
    descriptions.count_labelled_pieces: {"a:1, :2,:3,b, c :,a:1": 3, None: 0},
}


@pytest.mark.parametrize("function", EXAMPLES)
def test_examples(spark, function):
    examples = EXAMPLES[function]
    assert evaluate(spark, function, list(examples)) == list(examples.values())


def test_normalize_matches_python_reference_on_assigned_code_points(spark):
    characters = [chr(code_point) for code_point in range(0x20, 0x20000)]
    assigned = [c for c in characters if unicodedata.category(c) not in ("Cn", "Cs")]
    texts = [
        "|".join(assigned[start : start + 50]) for start in range(0, len(assigned), 50)
    ]

    def reference_normalize(value):
        ascii_only = (
            unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode()
        )
        return re.sub(" +", " ", ascii_only.replace('"', "").strip().lower())

    assert evaluate(spark, text.normalize, texts) == list(
        map(reference_normalize, texts)
    )
