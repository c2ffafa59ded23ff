"""All messages in this file are synthetic test data."""

from pyspark.sql.functions import col, length

from sitelink.llm.quotations import link_quotations, split_by_quote_level
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import generate_text, with_conflicting_columns

MESSAGES_SCHEMA = "message_id long, sent_at long, role string, text string, list string"


def run_link_quotations(spark, rows, **options):
    return link_quotations(
        with_conflicting_columns(make_df(spark, MESSAGES_SCHEMA, rows)), **options
    )


def test_parses_quote_levels_and_strips_attributions():
    text = "Kim wrote:\r\n\r\n> Lee wrote:\n> > one\n>> two\n>\n> three\nMine, as a > b.\nShe wrote:\nnothing"
    assert split_by_quote_level(text) == [
        (2, "one\n two"),
        (1, "three"),
        (0, "Mine, as a > b.\nShe wrote:\nnothing"),
    ]


def test_links_rewrapped_truncated_and_nested_quotes_to_source_messages(
    spark, at_scale
):
    question = "How do I sort a list? It holds a million numbers."
    rows = [
        (10, 1, "user", question),
        (
            7,
            2,
            "assistant",
            "A user wrote:\n> how do I\n> SORT a list?\nCall sorted on it, please.",
        ),
        (8, 5, "user", f"Thanks!\n\n> > {question}\n> Call sorted on it, please."),
        (
            9,
            3,
            "assistant",
            "> It holds a million numbers.\nThat is few.\n> Unknown words from elsewhere.\nReally.",
        ),
        (
            6,
            9,
            "user",
            "> > How do I sort a list?\n> This message has been lost.\nSame here.",
        ),
        (5, 4, "user", "> Nobody ever said this.\nAlone."),
    ]
    expected = [
        (10, 0, 10, None, 0, "user", question),
        (10, 1, 7, 10, 1, "assistant", "Call sorted on it, please."),
        (10, 2, 9, 10, 1, "assistant", "That is few.\n\nReally."),
        (10, 3, 6, 10, 1, "user", "Same here."),
        (10, 4, 8, 7, 2, "user", "Thanks!"),
        (5, 0, 5, None, 0, "user", "Alone."),
    ]
    assert_same_rows(run_link_quotations(spark, rows), expected)


def test_handles_deep_reply_chain_and_high_fan_out(spark, at_scale):
    chain_rows = [(i, i, None, f"> step {i - 1}\nstep {i}") for i in range(70)]
    fan_out_rows = [(i, i, None, "> step 0\nme too") for i in range(100, 2100)]
    expected = [
        (0, 0, None, 0),
        *((0, i, i - 1, i) for i in range(1, 70)),
        *((0, i, 0, 1) for i in range(100, 2100)),
    ]
    result = run_link_quotations(spark, chain_rows + fan_out_rows)
    assert_same_rows(
        result.select("conversation_id", "message_id", "parent_id", "depth"), expected
    )
    assert_same_rows(result.select("turn"), zip(range(2070)))


def test_nested_quotes_disambiguate_parents_with_identical_text(spark):
    rows, expected = [], []
    for root_id in (0, 10, 20):
        turns = [
            f"Question {root_id}?",
            "Yes.",
            "continue",
            f"Answer {root_id}.",
            "Thanks.",
        ]
        for turn in range(len(turns)):
            text = "\n".join(
                ">" * level + turn_text
                for level, turn_text in enumerate(turns[turn::-1][:4])
            )
            rows.append((root_id + turn, turn, None, text))
            expected.append(
                (root_id, turn, root_id + turn, root_id + turn - 1 if turn else None)
            )
    assert_same_rows(
        run_link_quotations(spark, rows).select(
            "conversation_id", "turn", "message_id", "parent_id"
        ),
        expected,
    )


def test_truncated_and_orphaned_nested_quotes_disambiguate_parents(spark, at_scale):
    canned_reply = "Please restart it first. Then write to us again."
    rows = [
        (1, 1, None, "My printer is very slow. It is an old one."),
        (2, 2, None, "My screen stays all black. It was fine until today."),
        (3, 3, None, f"> My printer is very slow. It is an old one.\n{canned_reply}"),
        (
            4,
            4,
            None,
            f"> My screen stays all black. It was fine until today.\n{canned_reply}",
        ),
        (5, 5, None, f"> This question has been lost.\n{canned_reply}"),
        (
            6,
            6,
            None,
            ">> My screen stays all black.\n> Please restart it first.\nBoth are shortened.",
        ),
        (
            7,
            7,
            None,
            ">> This question has been lost.\n> Then write to us again.\nThe opening is lost.",
        ),
        (
            8,
            8,
            None,
            f">>> It was fine until today.\n>> {canned_reply}\n> Never seen.\nThe parent is lost.",
        ),
        (
            9,
            9,
            None,
            f">> Nobody quoted this.\n> {canned_reply}\nNothing tells them apart.",
        ),
    ]
    expected = [
        (1, None),
        (2, None),
        (3, 1),
        (4, 2),
        (5, None),
        (6, 4),
        (7, 5),
        (8, 4),
        (9, 3),
    ]
    assert_same_rows(
        run_link_quotations(spark, rows).select("message_id", "parent_id"), expected
    )


def test_handles_edge_case_rows_ties_and_scopes(spark):
    long_text = generate_text(200_000, "long")
    rows = [
        *[(1, None, None, None, None)] * 2,
        (None, 0, "user", "no id", None),
        (2, 1, "user", "> yin\nyang", None),
        (3, 1, "user", "> yang\nyin", None),
        (3, 8, "user", "a later version", None),
        (4, 2, "user", "> yang\n", "another list"),
        (5, None, "user", long_text, None),
        (6, 1, "user", long_text, None),
        (7, 3, "user", f">{long_text}", None),
    ]
    result = run_link_quotations(spark, rows, scope=col("list")).select(
        "message_id", "parent_id", length("text")
    )
    expected = [(1, None, 0), (2, None, 4), (3, 2, 3), (4, None, 0)]
    expected += [(5, None, len(long_text)), (6, None, len(long_text)), (7, 5, 0)]
    assert_same_rows(result, expected)


def test_empty_table(spark):
    assert run_link_quotations(spark, []).collect() == []
