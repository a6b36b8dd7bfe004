"""Check that a person load with too many identifiers to broadcast still shuffles only the affected mirror rows."""

from pyspark.sql.functions import expr, lit

from tests.rows import get_final_plan, person, values


def test_persons_without_matching_number_or_document_are_not_shuffled(
    spark, store, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    constants = {
        name: lit(value) for name, value in person("1", "a", deleted_flag="N").items()
    }
    identifiers = {
        "hash_dc": expr("sha2(string(id), 512)"),
        "hash": expr("IF(id % 2 = 0, md5(string(id)), NULL)"),
    }
    persons = spark.range(5000).withColumns(constants | identifiers)
    document_matches = persons.filter("id < 300").withColumn(
        "hash", lit(None).cast("string")
    )
    number_matches = persons.filter("id BETWEEN 300 AND 599").withColumn(
        "hash_dc", lit("new")
    )
    staged = document_matches.union(number_matches).withColumn(
        "payment", expr("explode(sequence(1, 20))")
    )

    store.persons.mirror.replace(persons, "day 1")
    with store.persons.mirror.split_before("day 2", staged) as split:
        affected = values(split.affected, "hash_dc")
        assert len(affected) < 550
        assert set(
            values(
                persons.filter("id < 300 OR id < 600 AND hash IS NOT NULL"), "hash_dc"
            )
        ) <= set(affected)
        assert sorted(affected + values(split.unaffected, "hash_dc")) == values(
            persons, "hash_dc"
        )
        assert "hashpartitioning" not in get_final_plan(split.unaffected)
