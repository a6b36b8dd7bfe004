"""Test the audits against injected faults with hand-written expected results."""

from feedmirror import schemas
from feedmirror.identity.key_links import find_payments_after_deletion
from feedmirror.operators.changes import PAYMENTS
from feedmirror.operators.log import find_inconsistent_labels
from feedmirror.reports.load_audits import check_sender_volumes
from tests.rows import TODAY, payment, person, table, values


def test_volume_audit_flags_missing_low_and_high_volumes_but_not_global_resend(spark):
    baseline_counts = {
        "lost": 10,
        "halved": 20,
        "doubled": 40,
        "steady": 10,
        "small": 2,
    }
    daily_factors = {"day 1": 1, "day 2": 1, "day 3": 1, "day 4": 1, "resend": 8}
    counts = {
        (sender, day): n * factor
        for sender, n in baseline_counts.items()
        for day, factor in daily_factors.items()
    }
    counts |= {
        ("lost", "day 2"): 0,
        ("halved", "day 3"): 10,
        ("doubled", "day 3"): 80,
        ("steady", "day 4"): 11,
    }
    rows = [
        payment(table_name=f"SZN_{sender}_1", date=day)
        for (sender, day), n in counts.items()
        for _ in range(n)
    ]
    audit = check_sender_volumes(table(spark, schemas.PAYMENT_STAGING, rows))
    assert audit.count() == 25
    assert values(audit.filter("status != 'ok'")) == [
        ("doubled", "day 3", 80, 40.0, "high"),
        ("halved", "day 3", 10, 20.0, "low"),
        ("lost", "day 2", 0, 10.0, "missing"),
    ]


def test_label_audit_checks_null_keys_and_reports_clock_skew(spark):
    mirror = [
        payment("live"),
        payment("no date", d=None),
        payment("no kind", vd=None),
        payment("sound"),
    ]
    mirror.append(payment("july", insert_date="2021-07-01 03:00:00"))
    log = [
        payment("live", dws_act="I"),
        payment("no date", d=None, po=9),
        payment("no kind", vd=None, dws_act="I"),
        payment("sound", dws_act="U", po=9),
        payment("july", dws_act="U", po=9),
        payment("unknown", d=None, dws_act="U"),
    ]
    delta = table(
        spark,
        schemas.PAYMENT_DELTA,
        [row | {"insert_date": TODAY.stamp} for row in log],
    )
    problems = find_inconsistent_labels(
        PAYMENTS, table(spark, schemas.PAYMENT_MIRROR, mirror), delta
    )
    assert values(problems, "hash_dc", "problem") == [
        ("july", "wrong_clock"),
        ("live", "insert_of_live_row"),
        ("no date", "unlabelled_update"),
        ("unknown", "missing_insert"),
    ]


def test_resent_payments_are_counted_separately_from_payments_after_deletion(spark):
    persons = [person("1", "doc", deleted_flag="Y"), person("2", "alive")]
    incoming = [
        payment(d="2021-01-10", sm=1.0),
        payment(d="10.02.2021", sm=2.0),
        payment(d="2021-02-17", sm=10.0),
        payment(d="2021-02-17", sm=10.0),
        payment(d=None, sm=20.0),
        payment(d="2021-02-18", sm=400.0, dws_act="D"),
        payment("alive", d="2021-02-17"),
    ]
    log = [row | {"insert_date": TODAY.stamp} for row in incoming] + [
        payment(d="2021-03-01", insert_date="2021-01-01")
    ]
    person_tables = table(spark, schemas.PERSON_MIRROR, persons), table(
        spark, schemas.PERSON_DELTA, []
    )
    totals = find_payments_after_deletion(
        table(spark, schemas.PAYMENT_DELTA, log), *person_tables
    )
    assert values(
        totals, "hash_dc", "n_payments", "total_sm", "n_resent", "resent_sm"
    ) == [("doc", 2, 30.0, 2, 3.0)]
