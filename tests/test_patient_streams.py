"""Patient totals by load day: stopped and resumed streams, in any order, against a plain loop and the published summary."""

from test_streams import split_into_files
from vitreo.operators import cohort as C
from vitreo.plans import statistics_job as sj
from vitreo.sources.tables import read_table
from vitreo.streaming import exam_streams as ES
from vitreo.streaming import patient_streams as PS


def plain_totals(rows, days):
    """For each day, the newest row of every patient up to then."""
    totals = {}
    rows = sorted(rows, key=lambda r: r.loaded_at)
    for day in days:
        newest = {r.id: r for r in rows if r.loaded_at.date() <= day}
        for r in newest.values():
            sums = totals.setdefault((day, r.age_group), [0] + [None] * 8)
            sums[0] += 1
            for i, dx in enumerate(C.DX, 1):
                if r[dx] is not None:
                    sums[i] = (sums[i] or 0) + r[dx]
    return totals


def test_totals_do_not_depend_on_order_or_stops(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "exam_records")
    source, out, progress = (str(tmp_path / n) for n in ("source", "out", "progress"))

    def run():
        PS.run_patient_totals(ES.exam_stream(spark, source, files_per_trigger=1), out, progress).awaitTermination()

    newest_first = raw.orderBy(raw.loaded_at.desc(), raw.filename)
    split_into_files(newest_first.limit(120), source, 2)
    run()
    split_into_files(raw, source, 2, start=2)  # some rows for the second time
    run()
    found = {(r.load_day, r.age_group): list(r)[2:] for r in PS.patient_totals(spark, out).collect()}
    rows = C.typed_exams(raw).collect()
    days = sorted({r.loaded_at.date() for r in rows})
    assert found == plain_totals(rows, days)
    published = sj.cohort_summary_publish(spark, sf0001).where("summary = 'distinct_diagnosis_by_age_group'").collect()
    last = {band: dict(zip(C.TOTALS, sums[1:])) for (day, band), sums in found.items() if day == days[-1]}
    assert {(r.group_value, r.measure.lower()): r.value for r in published} == {
        (band, t): v for band, sums in last.items() for t, v in sums.items()}


def test_a_late_row_changes_only_its_days():
    first, second = (10, (5, "a,1")), (30, (9, "b,1"))
    assert PS.steps(dict([first, second])) == {(10, None, "a,1"), (30, "a,1", "b,1")}
    assert PS.steps(dict([first, second, (20, (7, "c,"))])) - PS.steps(dict([first, second])) == {(20, "a,1", "c,"), (30, "c,", "b,1")}
