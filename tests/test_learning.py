"""Tests for the ML models, evaluated on held-out rows."""

import random
import re
from collections import Counter, defaultdict
from statistics import mean

import pytest

from rehome import learning
from rehome.learning import majors
from rehome.operators import skew
from rehome.sources.tables import (
    FIELDS,
    HIERARCHY,
    MAJOR_CODES,
    MAJOR_VALUES,
    NODES,
    REVISIONS,
    TERM_DATA,
    TERM_NODES,
)
from tests.sites import THREE_NODE_SITE, generate_edge_case_site
from tests.support import (
    assert_rows_equal,
    fetch_rows,
    get_physical_plan,
    sample_site_path,
    write_site,
)


@pytest.fixture(scope="module")
def site():
    return sample_site_path("sf0.01")


def expected_split(nid, is_labelled):
    return "unlabelled" if not is_labelled else "test" if nid % 5 == 0 else "train"


def test_suggested_categories_beat_majority_class_baseline(spark, site):
    labels = dict(
        fetch_rows(
            site,
            """WITH main AS (SELECT tid FROM category_links GROUP BY tid ORDER BY count(*) DESC, tid LIMIT 12)
               SELECT nid, array(SELECT tid FROM category_links l JOIN main USING (tid) WHERE l.nid = posts.nid)
               FROM posts""",
        )
    )
    rows = learning.suggest_categories(spark, site).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(nid, expected_split(nid, tids)) for nid, tids in labels.items()],
    )
    ((majority_tid, _),) = Counter(
        tid for row in rows if row.split == "train" for tid in labels[row.id]
    ).most_common(1)
    held_out = [row for row in rows if row.split == "test"]
    accuracy = mean(row.suggested_tid in labels[row.id] for row in held_out)
    assert accuracy >= mean(majority_tid in labels[row.id] for row in held_out) + 0.4


def test_category_model_uses_text_at_end_of_long_bodies(spark, tmp_path):
    tid_by_nid = {nid: 30 + nid % 3 for nid in range(1, 61)}
    bodies = {
        nid: f"<p>{'filler ' * 20_000}</p>Sujet{tid}é"
        for nid, tid in tid_by_nid.items()
    } | {61: None}
    labelled = [link for link in tid_by_nid.items() if link[0] <= 50]
    contents = {
        NODES: [
            (nid, nid, None, "scholarship", None, None, None, None) for nid in bodies
        ],
        REVISIONS: [(nid, body, None, nid, None, None) for nid, body in bodies.items()],
        TERM_DATA: [(tid, None, None) for tid in (30, 31, 32, 33)],
        HIERARCHY: [(tid, 0) for tid in (30, 31, 32, 33)],
        TERM_NODES: [*labelled, *labelled, (5, 33), (1, 99)],
    }
    suggested = dict(
        learning.suggest_categories(spark, write_site(tmp_path, contents))
        .drop("split")
        .collect()
    )
    assert suggested.pop(61) in (30, 31, 32)
    assert suggested == tid_by_nid


def test_need_probability_ranks_held_out_posts(spark, site):
    rows = learning.predict_need_flag(spark, site).collect()
    flags = fetch_rows(
        site,
        "SELECT nid, field_need_value FROM posts LEFT JOIN latest_fields USING (nid)",
    )
    labels = {nid: {"1": 1, "0": 0}.get(flag) for nid, flag in flags}
    assert_rows_equal(
        [row[:3] for row in rows],
        [(nid, expected_split(nid, y is not None), y) for nid, y in labels.items()],
    )
    assert all(0 <= row.need_probability <= 1 for row in rows)
    neg_scores, pos_scores = (
        [row.need_probability for row in rows if row[1:3] == ("test", label)]
        for label in (0, 1)
    )
    assert mean(pos > neg for pos in pos_scores for neg in neg_scores) >= 0.85


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    words = {
        nid: "hidden" if nid % 5 == 0 else ("merit", "need")[nid % 2]
        for nid in range(1, 101)
    }
    contents = {
        NODES: [(nid, nid, 0, "scholarship", None, 1, 0, 0) for nid in [*words, 101]],
        REVISIONS: [
            (nid, word, "", nid, 0, 0) for nid, word in [*words.items(), (101, None)]
        ],
        FIELDS: [
            (nid, nid, str(int(word != "merit")), *[None] * 5)
            for nid, word in words.items()
        ],
    }
    rows = learning.predict_need_flag(spark, write_site(tmp_path, contents)).collect()
    probabilities = {row.id: row.need_probability for row in rows}
    assert (
        probabilities[2] < 0.2
        and probabilities[1] > 0.8
        and probabilities[5] == probabilities[101]
    )


def test_models_predict_with_minimal_training_data(spark, tmp_path):
    site = write_site(tmp_path, THREE_NODE_SITE)
    assert_rows_equal(
        learning.predict_need_flag(spark, site),
        [(1, "train", 1, 2 / 3), (2, "unlabelled", None, 2 / 3)],
    )
    assert {
        row.suggested_tid for row in learning.suggest_categories(spark, site).collect()
    } <= {10, 20}


def check_suggested_majors(spark, site):
    """Validate the suggestions and return their hit-rate gain over a popularity baseline."""
    codebook = [code for (code,) in fetch_rows(site, "SELECT code FROM major_codes")]
    query = "SELECT nid, list_sort(list(DISTINCT code)) FROM major_rows WHERE is_latest AND code > 0 GROUP BY nid"
    train_codes = dict(fetch_rows(site, query))
    held_out = {
        nid: codes.pop(nid // 5 % len(codes))
        for nid, codes in train_codes.items()
        if nid % 5 == 0 and len(codes) > 1
    }
    suggested = defaultdict(list)
    for row in sorted(learning.suggest_majors(spark, site).collect()):
        assert row.suggested_code in set(codebook) - {
            *train_codes[row.nid],
            *suggested[row.nid],
        }
        suggested[row.nid].append(row.suggested_code)
        assert (row.place, row.hidden_code) == (
            len(suggested[row.nid]),
            held_out.get(row.nid),
        )
    assert all(
        len(suggested[nid]) == min(5, len(codebook) - len(codes))
        for nid, codes in train_codes.items()
    )

    popular = [
        code
        for code, _ in Counter(
            code for codes in train_codes.values() for code in codes
        ).most_common()
    ]
    baseline = {
        nid: [code for code in popular if code not in train_codes[nid]][:5]
        for nid in held_out
    }
    return mean(
        (code in suggested[nid]) - (code in baseline[nid])
        for nid, code in held_out.items()
    )


def test_suggested_majors_beat_popularity_baseline(spark, site):
    assert check_suggested_majors(spark, site) >= 0.4


def test_suggested_majors_with_too_few_candidate_codes(spark, tmp_path):
    check_suggested_majors(spark, write_site(tmp_path, generate_edge_case_site()))


def test_majors_model_covers_every_code_in_large_codebook(spark, tmp_path):
    code_pairs = [(code, code + 1) for code in range(1, 3000, 2)]
    node_codes = code_pairs + [(first,) for first, _ in code_pairs]
    contents = {
        MAJOR_CODES: [(code, f"Major {code}") for code in range(1, 3001)],
        MAJOR_VALUES: [
            (nid, nid, str(code))
            for nid, codes in enumerate(node_codes)
            for code in codes
        ],
    }
    suggested = learning.suggest_majors(
        spark, write_site(tmp_path, contents), hold_out=False
    ).collect()
    assert Counter(row.nid for row in suggested) == dict.fromkeys(
        range(len(node_codes)), 5
    )
    top_pairs = [
        (*node_codes[row.nid], row.suggested_code)
        for row in suggested
        if row.place == 1 and row.nid >= 1500
    ]
    assert_rows_equal(top_pairs, code_pairs)


def test_broadcast_majors_model_is_not_salted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    rng = random.Random(0)
    contents = {
        MAJOR_CODES: [(code, f"Major {code}") for code in range(1, 10)],
        MAJOR_VALUES: [
            (nid, nid, str(code))
            for nid in range(80)
            for code in rng.sample(range(1, 10), 3)
        ],
    }
    site = write_site(tmp_path, contents)
    suggested_df = learning.suggest_majors(spark, site)
    assert not re.search(r"Left keys.*listed#.*_salt#", get_physical_plan(suggested_df))
    monkeypatch.setattr(majors, "BROADCAST_PAIRS", 0)
    assert_rows_equal(learning.suggest_majors(spark, site), suggested_df)


def test_spam_model_generalizes_to_borderline_terms(spark, tmp_path):
    # The spam names and URLs are synthetic.
    rng = random.Random(0)
    subjects = [
        "History",
        "Marine Biology",
        "Law",
        "Music",
        "Applied Physics",
        "Nursing",
        "Экономика",
    ]
    spam_phrases = [
        "BUY pills now",
        "CHEAP loans now",
        "FREE casino bonus",
        "WIN casino pills",
    ]
    non_spam = [
        (" and ".join(rng.sample(subjects, rng.randint(1, 6))), "A field of study")
        for _ in range(300)
    ]
    descriptions = ['<a href="https://shop.example">go</a>', None]
    obvious_spam = [
        (f"{rng.choice(spam_phrases)}!!! shop{n}.example", descriptions[n % 2])
        for n in range(40)
    ]
    borderline_spam = [(f"{phrase}!!", "") for phrase in spam_phrases]
    terms = [
        *non_spam,
        ("Law", "A field of study, see https://law.example"),
        (None, None),
        *obvious_spam,
        *borderline_spam,
    ]
    site = write_site(
        tmp_path, {TERM_DATA: [(tid, *term) for tid, term in enumerate(terms)]}
    )

    rows = learning.flag_spam_terms(spark, site).collect()
    assert_rows_equal(
        [(row.tid, row.is_spam) for row in rows],
        enumerate(term in obvious_spam + borderline_spam for term in terms),
    )
    assert all(row.is_spam == (row.spam_probability > 0.5) for row in rows)
    assert any(row.over_length_limit and not row.is_spam for row in rows)
    assert any(
        row.is_spam and row.split == "unlabelled" and not row.over_length_limit
        for row in rows
    )
