from pyspark.sql import functions as F

from newsriver.operators.collect import decoded_polls, entries
from newsriver.operators.messages import parse
from newsriver.sources.feeds import parse_feed
from newsriver.sources.jsontext import _decode_message
from newsriver.sources.pages import extract_body, extract_paragraphs

# The feed documents, pages and messages below are made up for the tests.
FEED = """<?xml version="1.0"?><rss version="2.0" xmlns:dc="http://purl.org/dc/elements/1.1/"><channel>
<item><title><![CDATA[ A &amp; B ]]></title><link>https://x/1</link><description><![CDATA[<p>s</p>]]></description>
<pubDate>Mon, 10 Feb 2025 00:30:00 +0900</pubDate><dc:date></dc:date></item>
<item><title>no link</title></item>
<item><title>T &amp; U</title><link>https://x/3</link><author>kim</author><dc:creator>lee</dc:creator>
<pubDate>Tue</pubDate></item>
<item><title>cut</title><link>https://x/4</link>"""


def test_feed_keeps_closed_items_of_a_cut_document():
    ok, entries = parse_feed(FEED)
    assert not ok
    assert [e[0] for e in entries] == [1, 3]
    first, third = entries
    assert first[1] == "A &amp; B" and first[3] == "<p>s</p>" and first[4] is None and first[5] == ""
    assert third[1] == "T & U" and third[4] == "lee" and third[5] == "Tue"


def test_feed_keeps_markup_that_is_not_escaped():
    item = "<rss><item><title>a <i>b</i></title><link>l</link><description> Hi <b>x</b> &amp; <i>y</i>z </description></item></rss>"
    assert parse_feed(item)[1] == [(1, "a b", "l", "Hi <b>x</b> & <i>y</i>z", None, None)]


def test_feed_null_and_garbage():
    assert parse_feed(None) == (False, [])
    assert parse_feed("<html>") == (False, [])


def test_body_paragraph_rule():
    html = '<p class="content_text text-l"> A <b>B</b> </p><p>x</p><p class="content_text text-l">C &amp; D</p>'
    assert "\n\n".join(extract_paragraphs(html)) == "A B\n\nC & D"
    assert extract_paragraphs('<p class="text-l content_text">A</p>') == []
    assert extract_paragraphs(None) is None


def test_body_unclosed_and_script():
    html = ('<script>var t = "<p class=\\"content_text text-l\\">ad</p>";</script>'
            '<div><p class="content_text text-l">one<p class="content_text text-l"> two </div>'
            '<p class="content_text text-l">   </p>')
    assert extract_paragraphs(html) == ["one", "two", ""]


def test_body_ends_with_its_parent():
    assert extract_paragraphs('<p>a<div><p class="content_text text-l">b</div>after') == ["b"]
    assert extract_paragraphs('<p class="content_text text-l">a<b>b</p><p class="content_text text-l">c</b>d</p>') == ["ab", "cd"]


def test_numbers_of_any_length_are_json():
    message = '{"title": "t", "link": "l", "summary": "s", "published": "p", "n": %s}'
    assert _decode_message(message % ("9" * 5000))[0] is None
    assert _decode_message(message % "NaN")[0] == "not_json"


def test_message_validation_reasons():
    assert _decode_message(None)[0] == "null_value"
    assert _decode_message("test-message")[0] == "not_json"
    assert _decode_message("{'title': 'x'}")[0] == "not_json"
    assert _decode_message('{"title": "a"} junk')[0] == "not_json"
    assert _decode_message("[]")[0] == "not_object"
    assert _decode_message('{"title": "t", "summary": "s", "published": ""}')[0] == "missing_field"
    assert _decode_message('{"title": 1, "link": "l", "summary": "s", "published": ""}')[0] == "wrong_type"
    assert _decode_message('{"title": "t", "link": "l", "summary": "s", "published": "", "author": 3}')[0] == "wrong_type"
    ok = _decode_message('{"title": "t", "title": "u", "link": "l", "summary": "s", "published": "p", "x": 1}')
    assert ok == (None, "u", "l", "s", "p", None, None)


def _python_steps(rows):
    return rows._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython [")


def test_texts_are_decoded_once_where_their_fields_are_filtered(spark):
    messages = spark.createDataFrame([], "msg_offset bigint, broker_ts timestamp, value string")
    assert _python_steps(parse(messages).filter("not parse_ok").select("msg_offset", "reason")) == 1
    polls = spark.createDataFrame([], "poll_id bigint, feed_id bigint, fetched_at timestamp, http_status int, xml string")
    assert _python_steps(entries(decoded_polls(polls))) == 1
    pages = spark.createDataFrame([], "html string").select(extract_body(F.col("html"))["body"].alias("body"))
    assert _python_steps(pages.filter("body != ''")) == 1
