"""Tests for reviews and assistant answers against hand-computed results. All texts and names are synthetic."""

from datetime import date

from bistrolake.plans import assistants, review_insights, reviews
from bistrolake.sources.csv_files import parse_engagement_records
from bistrolake.sources.lexicon import Lexicon
from tests.support import make_df, collect_sorted

TERMS = [
    ("ana", "staff", "Ana"),
    ("jose luis", "staff", "José Luis"),
    ("sr. (pepe)", "staff", "Pepe"),
    ("el camarero alto de la barra del fondo", "staff", "Alto"),
    ("car", "attribute", "Precio"),
    ("€", "attribute", "Precio"),
    ("tiempo de esper", "attribute", "Espera"),
    ("tarta de queso", "dish", "Tarta"),
]
MENTIONS = {
    "ANA, Ána y ana": ["Ana"],
    "mañana, anabel, ana_, ana2 y 2ana": [],
    "con José \n Luis.": ["José Luis"],
    "jose luisa y jose": [],
    "el Sr. (Pepe)!": ["Pepe"],
    "el srx (pepe) y el sr. (pepe)s": [],
    "el camarero alto de la barra del fondo": ["Alto"],
    "el camarero alto de la barra del patio": [],
    "carísimo, y el tiempo de espera": ["Espera", "Precio"],
    "escarola a 9€": [],
    "a 9 €": ["Precio"],
    "tarta de queso": [],
    None: [],
}


def find_mentioned_names(terms_df) -> list[list[str]]:
    rows = [
        {"review_id": review_id, "review_text": text}
        for review_id, text in enumerate(MENTIONS)
    ]
    rows.append(
        {
            "review_id": 99,
            "review_text": "gracias, ana n199999",
            "dishes_mentioned": "tarta, TARTA  de Queso",
        }
    )
    mentions_df = reviews.with_mentions(
        reviews.clean_reviews(make_df("reviews", rows)), Lexicon(terms_df)
    )
    return [
        names
        for _, names in collect_sorted(mentions_df, "review_id", "mentions.entity_name")
    ]


def test_matches_multiword_punctuated_and_prefix_terms():
    assert find_mentioned_names(make_df("review_terms", TERMS)) == [
        *MENTIONS.values(),
        ["Tarta", "Ana"],
    ]


def test_matching_scales_to_200_000_term_lexicon(spark):
    staff_terms_df = spark.range(200_000).selectExpr(
        "concat('ana n', id) AS term", "'staff' AS kind", "concat('N', id) AS canonical"
    )
    assert find_mentioned_names(
        make_df("review_terms", TERMS).union(staff_terms_df)
    ) == [*MENTIONS.values(), ["Tarta", "Ana", "N199999"]]


def test_negators_and_intensifiers_apply_once_within_two_token_window():
    kind_by_term = {
        "rico": "positive",
        "seco": "negative",
        "no": "negator",
        "muy": "intensifier",
    }
    lexicon = Lexicon(
        make_df(
            "review_terms",
            [
                *((term, kind, term) for term, kind in kind_by_term.items()),
                ("rico", "negative", ""),
            ],
        )
    )
    text = (
        "Muy muy rico. No no seco; no es tan rico\nrico rico rico rico, peroseco. Nada"
    )
    scored_df = reviews.with_clauses(
        make_df("reviews", [{"review_id": 1, "review_text": text}]), lexicon
    )
    assert collect_sorted(scored_df, "clauses.score") == [
        ([0.5, 1 / 3, 1 / 3, 1, -1 / 3, 0],)
    ]


def test_dish_quadrant_median_thresholds_are_inclusive():
    scores_by_dish = {
        "a": [0.5] * 5,
        "b": [-0.5] * 4,
        "c": [0.5] * 3,
        "d": [-0.5, -0.5, 0.25],
        "e": [0.1, 0.2, -0.3, 0.0],
        "f": [1.0] * 2,
    }
    rows = [
        (1, dish, score, "Negativo" if score < 0 else "Neutro")
        for dish, scores in scores_by_dish.items()
        for score in scores
    ]
    aspects_df = make_df(
        "venue_id bigint, dish string, aspect_score double, aspect_label string", rows
    )
    assert collect_sorted(
        review_insights.assign_dish_quadrants(aspects_df).drop("venue_id")
    ) == [
        ("a", 5, 0.5, 0, "Estrella"),
        ("b", 4, -0.5, 1, "Problema"),
        ("c", 3, 0.5, 0, "Oportunidad"),
        ("d", 3, -0.25, 2 / 3, "Bajo interés"),
        ("e", 4, 0, 0.25, "Estrella"),
    ]


def test_menu_match_requires_two_long_dish_tokens_in_same_entry():
    expected = {
        "Flan": True,
        "Pan de ajo": None,
        "Pulpo a la brasa": False,
        "Tarta de Queso Azúl": True,
    }
    dishes_df = make_df(
        "venue_id bigint, dish string", [*((1, dish) for dish in expected), (2, "Flan")]
    )
    menu_df = make_df(
        "venue_id bigint, entry_name string",
        [(1, name) for name in ("FLANES", "T.QUESO AZUL", "PULPO", "BRASA")] * 2,
    )
    assert collect_sorted(review_insights.with_menu_presence(dishes_df, menu_df)) == [
        *((1, *pair) for pair in expected.items()),
        (2, "Flan", None),
    ]


def test_quality_alerts_evaluate_only_latest_month_with_exclusive_threshold():
    scores_by_venue = {
        1: [0.0, 1.0, 2.0, -1.0],
        2: [0.0, 1.0, 2.0, -0.5],
        3: [1.0, 1.0, 1.0, -2.0],
        4: [0.0, 1.0, -4.0],
    }
    rows = [
        (venue_id, date(2026, 2 * n + 1, 9), score)
        for venue_id, scores in scores_by_venue.items()
        for n, score in enumerate(scores)
    ]
    rows += [(1, date(2026, 7, 31), -1.0), (1, None, 9.0), (1, date(2026, 9, 1), None)]
    alerts_df = review_insights.detect_quality_alerts(
        make_df("venue_id bigint, review_date date, review_score double", rows)
    )
    assert collect_sorted(
        alerts_df.filter("verdict IS NOT NULL OR z_score IS NOT NULL")
    ) == [
        (1, date(2026, 7, 1), 2, -1, 2 / 3, -2, "alert"),
        (2, date(2026, 7, 1), 1, -0.5, 2.5 / 3, -1.5, "ok"),
        (3, date(2026, 7, 1), 1, -2, 0, None, "no_variability"),
        (4, date(2026, 5, 1), 1, -4, -1, None, "too_short"),
    ]


def test_valid_fields_of_first_engagement_record_override_author_profile():
    text_prefix = "una cena estupenda en la plaza"
    rows = [
        (1, 1, "maps", "Inés", "Local Guide · 12 reseñas · 3 fotos"),
        (2, 1, "maps", "Leo", "7 reseñas"),
        (3, 1, "maps", "Eva", "nueva"),
        (4, 1, "travel", "Leo", "Local Guide · 9 reseñas", 40),
    ]
    body = f"""autor,texto,es_local_guide,n_resenas_autor,n_fotos_autor,reacciones_total
INES,{text_prefix.upper()} menor,False,muchas,8,5
Inés,{text_prefix},True,99,99,99
Leo,otra cena,True,99,99,99"""
    reviews_df = (
        make_df("reviews", rows)
        .drop("review_text")
        .selectExpr("*", f"'{text_prefix} mayor' AS review_text")
    )
    profiles_df = reviews.with_author_profile(
        reviews_df,
        parse_engagement_records(
            make_df("text_files", [(1, 1, "engagement", "e.csv", body)])
        ),
    )
    assert collect_sorted(profiles_df, "review_id", *profiles_df.columns[-5:]) == [
        (1, False, 12, 8, True, 5),
        (2, False, 7, None, False, None),
        (3, False, None, None, False, None),
        (4, False, 40, None, False, None),
    ]


def test_answer_alerts_use_only_negative_attributes_from_same_venue():
    responses = [
        (1, "CASA  Ñora es cara; tiempo de espera", "Casa Ñora"),
        (1, None, "Casa"),
        (2, "muy caro", " "),
    ]
    rows = [
        {"answer_id": n, "venue_id": venue_id, "response_text": text, "brand": brand}
        for n, (venue_id, text, brand) in enumerate(responses)
    ]
    scores = [
        (1, "attribute", "Precio", -0.1),
        (1, "attribute", "Espera", -0.5),
        (1, "attribute", "Espera", 0.5),
        (2, "dish", "Precio", -1.0),
    ]
    aspects_df = make_df(
        "venue_id bigint, entity_type string, entity_name string, aspect_score double",
        scores,
    )
    answers_df = assistants.annotate_answers(
        make_df("assistant_answers", rows),
        aspects_df,
        Lexicon(make_df("review_terms", TERMS)),
    )
    assert collect_sorted(
        answers_df, "answer_id", "names_brand", "attributes", "alerts"
    ) == [
        (0, True, ["Espera", "Precio"], ["Precio"]),
        (1, False, [], []),
        (2, False, ["Precio"], []),
    ]
