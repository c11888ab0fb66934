"""Answers, and the texts in them, are parsed once."""

from minutebars.operators.ingest import BAR_FIELDS, decode_bars
from minutebars.plans import ingest, publish
from minutebars.schemas import TABLES
from minutebars.sources.universe import load_universe


def test_labels_of_parts_need_no_parsed_answers(spark, tmp_path):
    spark.createDataFrame([], TABLES["responses"]).write.parquet(f"{tmp_path}/responses.parquet")

    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Generate ")

    assert parses(publish.raw_parts_from_answers(spark, str(tmp_path))) == parses(ingest.to_raw_bars(spark, str(tmp_path))) > 0


def test_texts_of_bars_and_codes_are_converted_once(spark, tmp_path):
    """A conversion repeated wherever its result is mentioned takes many times as long."""
    def replacements(df) -> int:
        return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(")

    def stored(schema, name):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    answers = stored("response_id long, accepted boolean, _bars string", "answers")
    assert replacements(decode_bars(answers)) == len(BAR_FIELDS)
    assert 0 < replacements(load_universe(stored(TABLES["stock_basic"], "stock_basic"))) < 100
