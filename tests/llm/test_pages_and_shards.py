"""Pages with misleading or very deep markup, site templates on large hosts, and slot maps used again. All input is made up."""

import time

import pytest
from pyspark.sql import functions as F

from quayside.llm import html_text, sharding
from quayside.session import scratch_path

STORY = "The harbour reopened on Monday after the storm, and the first ferries left at noon."


@pytest.mark.parametrize(
    "page",
    [
        "<nav>Menu</nav><div class='content has-sidebar'><article><p>{}</p></article></div>",
        "<form><nav>Menu</nav><article><p>{}</p></article><button>Send</button></form>",
        "<form><nav>Menu</nav><div><p>{}</p></div></form>",
        "<article><p class='notice-period'>{}</p><div class='share-bar'>Share</div></article>",
        "<div><p>{}</p></div><section class='comments'><article><p>Nice</p></article></section>",
        "<article><p>{}</p></article><section class='comments'><article><p>Nice</p></article></section>",
        "<article><header>{}</header><aside>Ad</aside></article><script>if (a < b) c()</script>",
    ],
)
def test_only_the_story_is_left(page):
    assert [text for text, *_ in html_text.text_blocks(page.format(STORY))] == [STORY]


@pytest.mark.parametrize("html", ["<div>" * 8000 + "x", "<font>x" * 8000, "<font>" * 8000 + "<p>x</p>" * 500, "<div>x" * 3000])
def test_deep_nesting_takes_no_longer_than_its_length(html):
    start = time.perf_counter()
    text = "".join(text for text, *_ in html_text.text_blocks(html))
    assert text == "x" * html.count("x")
    assert time.perf_counter() - start < 5


def test_a_teaser_on_a_fifth_of_the_pages_is_template(spark):
    teaser = "<div class='box'><div>Read our guide</div></div>"
    page = "<main>{}<div><p>Story {}</p></div></main>"
    rows = [(k, "https://port.example/a", page.format(teaser if k % 5 == 0 else "", k), "t", 1) for k in range(100)]
    rows += [(100, "https://other.example/", page.format(teaser, 100), "t", 1), (101, None, None, "t", 1), (102, "x", "", "t", 1)]
    pages = spark.createDataFrame(rows, "row long, url string, html string, template string, host int")
    found = html_text.extract_main_text(pages, "html", "url")
    assert found.columns == ["row", "url", "template", "host", "text"]
    texts = {r["row"]: r["text"] for r in found.collect()}
    assert texts == {k: f"Story {k}" for k in range(100)} | {100: "Read our guide\n\nStory 100", 101: "", 102: ""}
    assert html_text.extract_main_text(pages.limit(0), "html", "url").collect() == []


def test_a_stored_slot_map_is_edited(spark):
    folder = scratch_path(spark, "slot-map")
    rows = spark.range(1000).select("id", (F.col("id") % 50 + 1).alias("size"), F.lit(7).alias("begins"), F.lit("x").alias("rows"))
    place = lambda df, shards: {r["id"]: (r["shard"], r["place"]) for r in sharding.assign_shards(df, "size", ["id"], shards, folder).collect()}
    first = place(rows, 8)
    assert len(first) == 1000 and place(rows, 8) == first
    assert sharding.latest_version(spark, folder) == 2
    more = rows.union(spark.range(1000, 1010).selectExpr("id", "3L", "7", "'x'"))
    later = place(more, 8)
    assert len(later) == 1010 and sum(later[k][0] != first[k][0] for k in first) < 50
    fewer = place(rows, 5)
    totals = [sum(k % 50 + 1 for k, (s, _) in fewer.items() if s == shard) for shard in range(5)]
    assert max(totals) - min(totals) <= 50 and sorted(p for s, p in fewer.values() if s == 0) == list(range(sum(s == 0 for s, _ in fewer.values())))
