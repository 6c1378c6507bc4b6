from pyspark.sql import functions as F

from conftest import data_dir
from transit_dw.plans import imputation as IM
from transit_dw.sources.operational import Sources


def accuracy(spark, events):
    labelled = events.where(IM.has_category(events))
    train, test = labelled.randomSplit([0.8, 0.2], seed=7)
    model = IM.fit_category_model(train)
    scored = IM.predict_categories(model, test.withColumnRenamed("category", "truth"))
    hits = scored.select(F.avg((F.col("predicted_category") == F.col("truth")).cast("double"))).first()[0]
    majority = train.groupBy("category").count().orderBy(F.desc("count")).first()["category"]
    base = test.select(F.avg((F.col("category") == majority).cast("double"))).first()[0]
    return hits, base


def test_learns_a_planted_signal(spark):
    # Made-up records: the category follows a word of the name.
    words = {"Rodeio": "Esportes", "Vinho": "Gastronomia", "Samba": "Música", "Missa": "Religioso"}
    rows = [("2025-01-01", f"{i}ª Festa {w} do Vale", "Rio", "RJ", c)
            for i in range(200) for w, c in words.items()]
    rows += [("2025-01-01", "Festa Rodeio", "Rio", "RJ", None), ("2025-01-01", "Festa Samba", "Rio", "RJ", "")]
    events = spark.createDataFrame(rows, "event_date string, event_name string, city string, state string, category string")
    hits, base = accuracy(spark, events)
    assert hits > 0.95 and base < 0.5
    out = {r.event_name: r.predicted_category for r in IM.impute_event_category(events).collect()}
    assert out == {"Festa Rodeio": "Esportes", "Festa Samba": "Música"}


def test_held_out_accuracy_not_below_majority_baseline(spark):
    events = Sources(spark, data_dir("sf0.01")).tourism_event
    hits, base = accuracy(spark, events)
    assert hits >= base - 0.03
    missing = events.where(~IM.has_category(events)).count()
    assert IM.impute_event_category(events).count() == missing
