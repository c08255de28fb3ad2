"""Test advertiser entity resolution by printed name on synthetic ads and hand-labeled data."""

from collections import Counter, defaultdict
from statistics import fmean, harmonic_mean

from recordlens.plans.identities.jobs import identify_advertisers
from tests.support import run_sql_definition, make_inputs, to_sorted_tuples

LABELS_SQL = """
    SELECT row_id, generate_subscripts(labels, 1), unnest(labels)
    FROM (SELECT *, string_split(name_id, '; ') AS labels FROM result)
    WHERE len(labels) = len(string_split(name, '; '))
"""


def agreement(cluster_ids, labels):
    joint_counts = Counter(zip(cluster_ids, labels))
    marginal_counts = Counter(cluster_ids), Counter(labels)
    pairs = list(joint_counts.elements())
    return harmonic_mean(
        [
            fmean(joint_counts[p] / marginal_counts[axis][p[axis]] for p in pairs)
            for axis in (0, 1)
        ]
    )


def test_clusters_outperform_exact_name_matching_on_hand_labels(
    spark, sample, record_property
):
    predictions = {
        row[:2]: row for row in identify_advertisers(spark, sample).collect()
    }
    labels = {
        (row_id, position): label
        for row_id, position, label in to_sorted_tuples(
            run_sql_definition("clean_ads", sample, LABELS_SQL)
        )
    }
    cluster_score, baseline_score = (
        agreement([predictions[key][column] for key in labels], list(labels.values()))
        for column in ("person", "name")
    )
    record_property("agreement", (cluster_score, baseline_score))
    assert cluster_score > baseline_score + 0.05


def test_resolves_name_variants_partnerships_relocations_and_namesakes(spark, tmp_path):
    # The last field of each case lists the expected individuals, one letter per printed name.
    cases = [
        ("Ada B. Hem", "Milliner", "Aton", "a"),
        ("Miss A. Hem", "milliner; Tailor", "ATON", "a"),
        ("Hem A", None, "Beton", "a"),
        ("Miss Hem", "Milliner", "Aton", "a"),
        ("Mr. Eli Cuff; A.B. Hem", "Tailor", "Ceton", "ea"),
        ("E. Cuff & Co.", "Tailor", None, "e"),
        ("Mrs. Hem", "Milliner", "Aton", "m"),
        ("Amos Hem", "Hatter", "Deton", "h"),
        ("Ida Lace; Una Lace", "Dressmaker", "Aton", "iu"),
        ("Una Lace", "Dressmaker", "Aton", "u"),
        ("Miss Lace", "Dressmaker", "Aton", "l"),
        ("-; ; 1844", None, None, "xyz"),
        ("NA", "Tailor", "Aton", ""),
    ]
    ads = [
        dict(zip(["row_id", "name", "job_title", "city"], (n, *c)))
        for n, c in enumerate(cases)
    ]
    labels_by_person = defaultdict(list)
    for row in identify_advertisers(spark, make_inputs(tmp_path, ads=ads)).collect():
        assert row.name == cases[row.row_id][0].split("; ")[row.position - 1]
        labels_by_person[row.person].append(cases[row.row_id][3][row.position - 1])
    assert (
        sorted(map("".join, labels_by_person.values()))
        == "aaaaa ee h i l m uu x y z".split()
    )


def test_empty_input_returns_no_rows(spark, empty):
    assert identify_advertisers(spark, empty).collect() == []
