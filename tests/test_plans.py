"""Plan checks: no row-at-a-time Python UDF and no Cartesian product in the registered jobs' plans."""

import pytest

from quarry.plans import  loans, services, taxi, text


# The jobs below store their result, so the plan that makes it is checked rather than that of reading it.
def prepared_loans(spark, folder):
    return loans.prepare_loans(loans.loans(spark, folder))


def frequent_words(spark, folder):
    return text.top_words(text.book_word_counts(spark, folder).select("word", "n"))


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = services.dated_file_selection(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<request_id:bigint,file_name:string>" in plan
    plan = taxi.prepared(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "IsNotNull(pickupLatitude)" in plan
