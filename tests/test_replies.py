import json

from regiostat.plans.replies import latest_usable, parsed_replies, reply_texts

# Every reply body below is made up for the test.
LABELS = {"0": {"label_name": "Klaster 0 - Satu", "description": "pertama"},
          "x1": {"label_name": "Lain"}}


def _body(text=None, success=True, where="content"):
    result = {}
    if where == "content":
        result = {"choices": [{"message": {"role": "assistant", "content": text}}]}
    elif where == "response":
        result = {"choices": [{"message": {"content": ""}}], "response": text}
    elif where == "text":
        result = {"text": text}
    return json.dumps({"success": success, "result": result, "errors": []})


def _replies(spark, bodies):
    rows = [(i + 1, f"2026-01-0{min(i + 1, 9)} 00:00:00", 3, True, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "reply_id long, requested_at string, requested_k int, "
                                       "success boolean, body string").selectExpr(
        "reply_id", "cast(requested_at as timestamp) as requested_at", "requested_k", "success", "body")


def test_reply_shapes_and_reasons(spark):
    answer = json.dumps({"report": "# R\\nline", "labels": LABELS})
    raw_break = '{"report": "a\nb\tc", "labels": {}}'
    bodies = [
        _body(answer), _body(answer, where="response"), _body(answer, where="text"),
        _body(answer, success=False), _body("", where="content"), None, "oops",
        _body("```json\n" + answer + "\n```"), _body("```\n{}\n```"), _body(raw_break),
        _body("{}"), _body("oops, {"), _body("[1, 2]"),
        json.dumps({"success": "true", "result": {"text": answer}}),
        json.dumps({"success": True, "result": {"choices": [{"message": {"content": 5}}], "text": answer}}),
        json.dumps({"success": True, "result": {"response": {"report": "x"}}}),
    ]
    df = _replies(spark, bodies)
    texts = {r.reply_id: (r.ok, r.text) for r in reply_texts(df).collect()}
    assert texts[1] == (True, answer) and texts[2] == (True, answer) and texts[3] == (True, answer)
    assert texts[4] == (False, None) and texts[5] == (True, None)
    assert texts[6] == (False, None) and texts[7] == (False, None) and texts[14] == (False, None)
    # A number or an object where the text should be is not answer text.
    assert texts[15] == (True, answer) and texts[16] == (True, None)
    got = {r.reply_id: r for r in parsed_replies(df).collect()}
    reasons = {k: v.reason for k, v in got.items()}
    assert reasons == {1: None, 2: None, 3: None, 4: "not ok", 5: "no text", 6: "not ok", 7: "not ok",
                       8: None, 9: None, 10: None, 11: None, 12: "bad json", 13: "bad json", 14: "not ok",
                       15: None, 16: "no text"}
    assert got[1].report == "# R\\nline"
    assert got[1].labels["0"].label_name == "Klaster 0 - Satu"
    assert got[1].labels["x1"].description is None
    assert got[8].labels == got[1].labels
    assert got[9].report == "" and got[9].labels == {}
    assert got[10].report == "a\nb\tc"
    assert got[11].usable and got[11].report == "" and got[11].labels == {}


def test_latest_usable_and_repeated_label_keys(spark):
    dup = '{"report": "r", "labels": {"1": {"label_name": "first"}, "1": {"label_name": "second"}}}'
    df = _replies(spark, [_body('{"report": "old"}'), _body(dup), _body("oops")])
    row = latest_usable(df).first()
    assert row.reply_id == 2 and row.report == "r"
    assert row.labels == {"1": row.labels["1"]} and row.labels["1"].label_name == "second"
    none = latest_usable(_replies(spark, [_body("oops")]))
    assert none.count() == 0


def test_odd_answers_and_envelopes(spark):
    answers = ['```json\r\n{"report": "crlf"}\r\n```', '```\n  {"report": "spaces"}  \n```', '{"report":"x"} junk }', '{"report": "r", "labels": []}',
               '{"report": "r", "labels": {"1": "plain text", "2": {"label_name": "n"}}}', '{"report": 5}', '{"report": "5"}']
    df = _replies(spark, [_body(a) for a in answers] + [_body('{"report": "x"}') + " more"])
    got = {r.reply_id: r for r in parsed_replies(df).collect()}
    assert [got[i].reason for i in range(1, 9)] == [None, None, "bad json", None, None, None, None, "not ok"]
    assert [got[i].report for i in (1, 2, 4, 5, 6, 7)] == ["crlf", "spaces", "r", "r", "", "5"]
    assert got[4].labels == {} and got[5].labels["2"].label_name == "n"
    assert not (got[5].labels["1"] and got[5].labels["1"].label_name)
