"""Pages and addresses that are not written as they should be; all of them are made up."""
import pytest

from botwatch.llm import html_text, urls

PARAGRAPHS = [f"This is paragraph {k} of the story, and it isn't short at all, {'so it goes on and on ' * 6}" for k in range(3)]


@pytest.mark.parametrize("tag", ["<p title=Bob's>", "<p class='a>b'>", '<p title="5 > 4" x>', '<p alt="5" tall">', "<p data-x = 'it is \"quoted\"' >"])
def test_quotes_open_values_only_after_an_equals_sign(tag):
    html = "<html><body><article>" + "".join(f"{tag}{p}</p>" for p in PARAGRAPHS) + "</article></body></html>"
    assert html_text.main_text(html) == " ".join(p.strip() for p in PARAGRAPHS)


def test_unclosed_quote_keeps_the_text_behind_it():
    html = "<article>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS[:2]) + f'<p title="oops>{PARAGRAPHS[2]}</p></article>'
    assert html_text.main_text(html) == " ".join(p.strip() for p in PARAGRAPHS)


def test_addresses_without_a_scheme_are_judged_by_spelling(spark):
    good = [f"https://{a}{b}.example.org/{a}/{k}" for a in ("garden", "museum", "letters", "weather") for b in ("news", "daily", "club") for k in range(20)]
    bad = [f"http://casino-win{k}.example.com/p" for k in range(60)]
    odd = ["casino-win5.example.com/p", "garden/museum", None]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(good + bad + odd)], "page_id long, url string")
    verdicts = {r["url"]: (r["host"], r["verdict"]) for r in urls.filter_urls(pages, {}, "casino").collect()}
    assert [verdicts[u] for u in odd] == [("", "block"), ("", "allow"), ("", "allow")]


def test_only_null_addresses(spark):
    pages = spark.createDataFrame([(1, None), (2, None)], "page_id long, url string")
    assert [r["verdict"] for r in urls.filter_urls(pages, urls.RULES, urls.REJECTED_WORDS).collect()] == ["allow"] * 2
