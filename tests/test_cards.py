"""Card parsing: hand-written cards, incomplete ones, and whole card-dump tables."""

import time

import pytest

from tests.conftest import data_dir, parsed_cards
from vitrina.plans import silver

NAMES = ("unidades_disponibles", "moneda", "precio_desde", "modelo", "area_m2", "piso_min", "piso_max", "dormitorios", "banos")

# Made-up card texts for the test, with the values they state; None for texts that aren't cards.
CARDS = {
    "Plano Torre 3 unidades disponibles Desde S/ 412,350 Modelo B2 61.25 m² Pisos 4 al 12 2 dorms. 1 baño": (3, "S/", 412350.0, "B2", 61.25, 4, 12, 2, 1),
    "35 unidades disponibles Desde US$ 99,000 Modelo TIPO 7 40,5 m2 Pisos 6 y 8 1 dorm 2 baños": (5, "US$", 99000.0, "TIPO", 40.5, 6, 6, 1, 2),
    "Plano Z 1 unidad disponible Desde S/ 1.234.567 Modelo DUPLEX-R 152.25 mÂ² Piso 9 4 dorms. 2 baÃ±os": (1, "S/", 1234567.0, "DUPLEX-R", 152.25, 9, 9, 4, 2),
    # Model and area, and floor and bedrooms, share their digits.
    "Plano A 2 unidades disponibles Desde S/ 9 Modelo B61.25 m² Piso 32 dorms 1 baño": (2, "S/", 9.0, "B61", 25.0, 3, 3, 2, 1),
    "6 unidades disponibles Desde S/ 200,000 Modelo A1 50 m² Piso 3 2 dorms 1 baño": None,
    "Plano Y 2 unidades disponibles Desde $ 150,000 Modelo A1 50 m² Piso 3 2 dorms 1 baño": None,
    "Cotizar ahora 48215": None,
    "": None,
}


def test_hand_written_cards(spark):
    got = parsed_cards(spark, CARDS)
    for text, expected in CARDS.items():
        assert got[text]["parse_ok"] is (expected is not None), text
        if expected:
            assert tuple(got[text][n] for n in NAMES) == expected, text
    assert (got["Cotizar ahora 48215"]["modelo"], got["Cotizar ahora 48215"]["precio_desde"]) == ("", 48215.0)


def test_many_incomplete_offers_are_read_in_time(spark):
    # A made-up page text: no bathrooms follow any of its offers.
    offer = " 3 unidades disponibles Desde S/ 412,350 Modelo B2 61.25 m² Pisos 4 al 12 2 dorms."
    start = time.time()
    assert [r["parse_ok"] for r in parsed_cards(spark, ["1 baño" + offer * 1000]).values()] == [False]
    assert time.time() - start < 30


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_block_is_a_card_or_a_reject(spark, scale):
    tables = data_dir(scale)
    cards = {r["block_id"] for r in silver.card_fields(spark, tables).collect()}
    rejects = {r["block_id"] for r in silver.card_rejects(spark, tables).collect()}
    every = {r["block_id"] for r in spark.read.parquet(f"{tables}/card_dumps.parquet").select("block_id").collect()}
    assert cards and rejects and not cards & rejects and cards | rejects == every


def test_extended_grammar(spark):
    from vitrina.functions.cards import with_card_fields

    # Made-up card texts for the test.
    cases = [
        "6 unidades disponibles Desde S/ 200,000 Modelo TIPO 5 61.25 m² Pisos 9 y 10 2 dorms 1 baño",
        "Plano Y 2 unidades disponibles Desde $ 150,000 Modelo A1 50 m² Pisos 5, 7, 9 2 dorms 1 baño",
        "Plano Z 3 unidades disponibles Desde US$ 99 Modelo DUPLEX K 64,74 m² Pisos 3 al 8 2 dorms. 1 baño",
        "Cotizar ahora 48215",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "block_id long, text string")
    got = {r["block_id"]: r for r in with_card_fields(df, "text", extended=True).collect()}
    assert (got[0]["unidades_disponibles"], got[0]["modelo"], got[0]["area_m2"], got[0]["piso_min"],
            got[0]["piso_max"]) == (6, "TIPO 5", 61.25, 9, 10)
    assert (got[1]["moneda"], got[1]["precio_desde"], got[1]["piso_min"], got[1]["piso_max"]) == ("US$", 150000.0, 5, 9)
    assert (got[2]["modelo"], got[2]["area_m2"], got[2]["piso_min"], got[2]["piso_max"]) == ("DUPLEX K", 64.74, 3, 8)
    assert got[3]["parse_ok"] is False
    plain = {r["block_id"]: r for r in with_card_fields(df, "text").collect()}
    assert plain[0]["parse_ok"] is False and plain[1]["parse_ok"] is False and plain[2]["modelo"] == "DUPLEX"
