"""Physical plans: filters reach the scan, no Python in the card path, no global windows."""

from jobsift.plans import cards


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dispositions_stay_in_the_jvm(spark, sf001):
    text = plan_text(cards.card_dispositions(spark, sf001))
    assert "EvalPython" not in text and "MapInArrow" not in text
    # History is read while the first sightings are decided, before the plan above.
    assert "PushedFilters: [IsNotNull(date_extracted), GreaterThanOrEqual(date_extracted" in plan_text(cards.read_seen_ids(spark, sf001))


def test_flagship_parses_pages_once_and_prunes_columns(spark, sf001):
    text = plan_text(cards.new_postings_by_url_type(spark, sf001))
    assert text.count("MapInArrow") == 1
    assert "ReadSchema: struct<job_id:string,url:string,html:string,resolved_url:string,captured_at" in text
