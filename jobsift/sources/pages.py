"""Captured HTML tables to rows: result cards, apply controls, facet options.

Each job is a ``mapInArrow`` over the page table: one task parses the pages of
its own input split, nothing is shuffled, and only the small extracted
columns leave the Python worker.  Select the needed columns (and semi-join
to the needed keys) before calling, since Catalyst cannot look inside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from jobsift.session import expose_package


CARD_ROWS = T.StructType([
    T.StructField("search_id", T.StringType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("data_job_id", T.StringType()),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
    T.StructField("text", T.StringType()),
    T.StructField("company_text", T.StringType()),
    T.StructField("location_text", T.StringType()),
    T.StructField("captured_at", T.TimestampNTZType()),
])

APPLY_ROWS = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("apply_href", T.StringType()),
    T.StructField("control_text", T.StringType()),
    T.StructField("resolved_url", T.StringType()),
])

FACET_ROWS = T.StructType([
    T.StructField("search_id", T.StringType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("section", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("label", T.StringType()),
])


def _cards_batches(batches):
    import pyarrow as pa
    from jobsift.sources import html as H

    for batch in batches:
        cols = {name: batch.column(name).to_pylist()
                for name in ("search_id", "page_offset", "html", "captured_at")}
        out = {f.name: [] for f in CARD_ROWS.fields}
        for sid, off, page, cap in zip(cols["search_id"], cols["page_offset"],
                                       cols["html"], cols["captured_at"]):
            for pos, djid, hrefs, text, comp, loc in H.cards_of_page(page):
                out["search_id"].append(sid)
                out["page_offset"].append(off)
                out["position"].append(pos)
                out["data_job_id"].append(djid)
                out["hrefs"].append(hrefs)
                out["text"].append(text)
                out["company_text"].append(comp)
                out["location_text"].append(loc)
                out["captured_at"].append(cap)
        yield pa.RecordBatch.from_pydict(out, schema=_arrow_schema(CARD_ROWS))


def _apply_batches(batches):
    import pyarrow as pa
    from jobsift.sources import html as H

    for batch in batches:
        cols = {name: batch.column(name).to_pylist()
                for name in ("job_id", "captured_at", "url", "html", "resolved_url")}
        out = {f.name: [] for f in APPLY_ROWS.fields}
        for jid, cap, url, page, resolved in zip(cols["job_id"], cols["captured_at"], cols["url"],
                                                 cols["html"], cols["resolved_url"]):
            status, href, text = H.apply_control(page, url)
            out["job_id"].append(jid)
            out["captured_at"].append(cap)
            out["status"].append(status)
            out["apply_href"].append(href)
            out["control_text"].append(text)
            out["resolved_url"].append(resolved)
        yield pa.RecordBatch.from_pydict(out, schema=_arrow_schema(APPLY_ROWS))


def _facet_batches(batches):
    import pyarrow as pa
    from jobsift.sources import html as H

    for batch in batches:
        cols = {name: batch.column(name).to_pylist()
                for name in ("search_id", "page_offset", "html")}
        out = {f.name: [] for f in FACET_ROWS.fields}
        for sid, off, page in zip(cols["search_id"], cols["page_offset"], cols["html"]):
            for section, pos, label in H.facet_options(page):
                out["search_id"].append(sid)
                out["page_offset"].append(off)
                out["section"].append(section)
                out["position"].append(pos)
                out["label"].append(label)
        yield pa.RecordBatch.from_pydict(out, schema=_arrow_schema(FACET_ROWS))


def _arrow_schema(struct: T.StructType):
    import pyarrow as pa
    kinds = {
        T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(),
        T.TimestampNTZType: pa.timestamp("us"), T.BooleanType: pa.bool_(),
    }

    def conv(dt):
        if isinstance(dt, T.ArrayType):
            return pa.list_(conv(dt.elementType))
        return kinds[type(dt)]

    return pa.schema([pa.field(f.name, conv(f.dataType)) for f in struct.fields])


def extract_cards(result_pages: DataFrame) -> DataFrame:
    """One row per job card of each captured result page (exact page repeats once).

    Cards keep document order as ``position``; nested copies are cards too.
    """
    expose_package(result_pages.sparkSession)
    pages = result_pages.select("search_id", "page_offset", "html", "captured_at")
    # Copies of a page give identical card rows: drop them after parsing so
    # only the small extracted rows are shuffled, never the HTML.
    return (pages.mapInArrow(_cards_batches, CARD_ROWS)
            .dropDuplicates(["search_id", "page_offset", "position"]))


def extract_apply_links(detail_pages: DataFrame) -> DataFrame:
    """Apply control of each detail page: status found / no_href / no_control.

    ``apply_href`` has entities decoded and is resolved against the page URL.
    """
    expose_package(detail_pages.sparkSession)
    pages = detail_pages.select("job_id", "captured_at", "url", "html", "resolved_url")
    return pages.mapInArrow(_apply_batches, APPLY_ROWS)


def extract_facet_labels(result_pages: DataFrame) -> DataFrame:
    """Title and Job type facet options of each captured result page."""
    expose_package(result_pages.sparkSession)
    pages = result_pages.select("search_id", "page_offset", "html")
    return (pages.mapInArrow(_facet_batches, FACET_ROWS)
            .dropDuplicates(["search_id", "page_offset", "position"]))
