"""Tests for predicted ratings, evaluated on partners held out from training."""

from collections import Counter

import pytest

from martloom.reports.rating import RATINGS, partner_rating_estimate
from tests.support.rows import as_dicts, read_rows, values, write_source

KEY = ["schema_name", "partner_id"]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_holdout_accuracy_exceeds_majority_class_baseline(spark, data_root, size):
    rows = as_dicts(partner_rating_estimate(spark, str(data_root / size)))
    ((majority_class, _),) = Counter(
        row["rating"] for row in rows if row["split"] == "train"
    ).most_common(1)
    holdout = [row for row in rows if row["split"] == "test"]
    gain = sum(
        (row["predicted_rating"] == row["rating"]) - (majority_class == row["rating"])
        for row in holdout
    )
    assert gain / len(holdout) >= 0.1


def test_all_partners_are_scored_without_holdout_label_leakage(
    spark, tmp_path, awkward
):
    partners = [
        (
            row | {"rating": "High"}
            if row["rating"] in RATINGS and row["id"] % 5 == 0
            else row
        )
        for row in read_rows(awkward, "src_partner")
    ]
    modified_source = write_source(
        tmp_path, [], catalog=read_rows(awkward, "src_catalog"), partner=partners
    )
    before, after = (
        values(
            partner_rating_estimate(spark, source),
            *KEY,
            "split",
            "predicted_rating",
            "confidence"
        )
        for source in (awkward, modified_source)
    )
    assert before == after
    assert all(
        rating in RATINGS and 0.25 <= confidence <= 1
        for *_, rating, confidence in before
    )


@pytest.mark.parametrize("only_rating", [None, "Low", "High"])
def test_handles_single_class_or_empty_training_set(spark, tmp_path, only_rating):
    ratings = {1: only_rating, 2: "unknown", 5: "Medium"}
    partners = [
        {"schema_name": "a", "id": partner_id, "rating": rating}
        for partner_id, rating in ratings.items()
    ]
    df = partner_rating_estimate(spark, write_source(tmp_path, ["a"], partner=partners))
    df = df.selectExpr("*", "confidence IS NULL AS blank")
    assert values(df, "partner_id", "split", "predicted_rating", "blank") == [
        (1, "train" if only_rating else "unrated", only_rating, not only_rating),
        (2, "unrated", only_rating, not only_rating),
        (5, "test", only_rating, not only_rating),
    ]
