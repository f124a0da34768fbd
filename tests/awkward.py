"""A small dataset of edge-case rows. All names and texts are synthetic."""

import random
import unicodedata
from datetime import UTC, datetime, timedelta

from lodgelens.functions.reviews import HIGH_LEVEL, LOW_LEVEL
from lodgelens.schemas import SCORE_COLUMNS
from lodgelens.sources.csv_files import HOTEL_EXPORT, REVIEW_EXPORT
from tests.support import make_listing, review

SYLLABLES = "khách sạn trung tâm gần biển sạch sẽ gia đình phòng đẹp và rất là hồ bơi ồn ào".split()
NOISE_TOKENS = [
    *"24/7 35m² ! , 😊 _ Ở ٣ a1b".split(),
    "\r\n",
    "\xa0",
    "“Khách",
    "SẠN”",
    "\\",
]
EDGE_CASE_SCORES = [
    None,
    "",
    " 8,5\t",
    *"+7 -1 1e1 8f nan inf 9. ,5 11".split(),
    "8\n",
    "８",
]
STOP_WORDS = ["và", "và", "rất_là", "Gần", "là ", "ở", "", ",", "!"]
STOP_WORDS += [f"{name}_low" for name in SCORE_COLUMNS]
COMPOUNDS = (
    "khách_sạn khách_sạn khách_sạn_trung_tâm sạn_trung trung_tâm sạch_sẽ rất_là Gia_Đình hồ hồ_bơi "
    "ồn_ào_và_rất_là"
).split()
NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)


def decomposed(text: str) -> str:
    return unicodedata.normalize("NFD", text)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all raw tables with nulls, blanks, duplicate rows and keys, ties and a skewed hotel."""
    rng = random.Random(7)
    reviews = _make_reviews(rng)
    hotel_header = HOTEL_EXPORT.header
    review_header = REVIEW_EXPORT.header
    return {
        "hotels": _hotels(rng),
        "hotel_reviews": reviews,
        "hotel_updates": _make_updates(rng),
        "hotel_files": _make_export_files(
            hotel_header, 'h1,"A, ""B""",,"","8,5",1,2,3,4,5,6,7,"x\r\ny\\"'
        ),
        "review_files": _make_export_files(
            review_header, 'h1, An ,,"",nan,"8,5",,,“t”,"x\r\ny\\"'
        ),
        "search_requests": _make_requests(_make_searches(rng)),
        "recommend_requests": _make_requests(
            {**row, "num_results": rng.choice([None, -1, 0, 1, 5, 2000])}
            for row in [
                *reviews[:40],
                {"reviewer_name": "nobody"},
                {"group_name": "SOLO "},
            ]
        ),
        "hotel_lookups": _make_requests(
            {"hotel_id": key}
            for key in ["h1", "h1", "h2", "h30", "h33", "h36", "h99", "", None]
        ),
        "stop_words": [{"word": word} for word in STOP_WORDS],
        "compound_words": [{"word": word} for word in COMPOUNDS],
    }


def _random_text(rng: random.Random, num_phrases: int) -> str:
    tokens = []
    for _ in range(num_phrases):
        start = rng.randrange(len(SYLLABLES))
        tokens += SYLLABLES[start : start + rng.randint(1, 4)]
        tokens += rng.sample(NOISE_TOKENS, rng.randint(0, 1))
    return rng.choice([str, str, str, str.upper, decomposed])(" ".join(tokens))


def _hotels(rng: random.Random) -> list[dict]:
    shared_description = _random_text(rng, 8)
    regular_listings = [
        make_listing(
            n,
            _random_text(rng, 6),
            f"{5 + n % 5},{n % 10}",
            comments_count=rng.choice([6, 11, 30]),
        )
        for n in range(1, 16)
    ]
    return [
        *regular_listings,
        *(make_listing(n, shared_description) for n in range(16, 26)),
        make_listing(
            26, shared_description + " hồ bơi", hotel_id="h16", hotel_name="Hotel 16"
        ),
        make_listing(27, "", "7,95", hotel_name=None),
        make_listing(28, " \xa0\n", "8,35", hotel_name=""),
        make_listing(29, "unrelated words", "1", hotel_id=None),
        make_listing(30, None),
        make_listing(31, scores=None),
        make_listing(
            32, scores="nan", total_score="1e1", hotel_id="h1", hotel_name="hotel 1"
        ),
        make_listing(33, comments_count=5),
        make_listing(34, comments_count=None, hotel_id=" h2"),
        make_listing(35, comments_count=-1, hotel_name="😊", hotel_id=None),
        make_listing(-36, hotel_id="h36", hotel_name="Ｚ"),
        make_listing(37, "và", "2"),
        *(
            make_listing(40 + i, _random_text(rng, 2), location=text)
            for i, text in enumerate(EDGE_CASE_SCORES)
        ),
    ]


def _make_reviews(rng: random.Random) -> list[dict]:
    edge_case_dates = [
        None,
        "",
        "30 tháng 2 2023 (1 tháng 3 2023)",
        "1 Tháng 3 2023",
        "1 tháng 1 1023",
    ]
    edge_case_dates += [
        "123\xa0tháng\n04  20225",
        "29 tháng 2 năm 2024",
        "0 tháng 13 2022",
    ]
    edge_case_names = [None, "", " GUEST 1", "\tĐ", "h1"]
    levels = [
        HIGH_LEVEL,
        HIGH_LEVEL,
        LOW_LEVEL,
        LOW_LEVEL.lower(),
        decomposed(HIGH_LEVEL),
        None,
    ]

    def maybe_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    rows = [
        review(
            3 * i,
            (
                maybe_edge_case(f"h{rng.randint(2, 34)}", None, "", "h99", " h2")
                if i % 3
                else "h1"
            ),
            reviewer_name=maybe_edge_case(
                f"Guest {rng.randint(1, 6)}", *edge_case_names
            ),
            nationality=maybe_edge_case("Xứ Lạ", None, "", "xứ lạ "),
            group_name=maybe_edge_case(
                rng.choice(["Solo", "Cặp đôi"]), None, "", "SOLO "
            ),
            room_type=rng.choice(["Suite", "suite", None]),
            score=maybe_edge_case(
                rng.choice(["4", "6,5", "8", "8.0", "9,25", "10"]), *EDGE_CASE_SCORES
            ),
            score_level=rng.choice(levels),
            review_date=maybe_edge_case(
                f"Ngày 28 tháng {rng.randint(1, 12)} năm 2023", *edge_case_dates
            ),
            title=rng.choice(['"Tốt"', "“Tệ", "it's", '""', None]),
            body=maybe_edge_case(
                _random_text(rng, 3), None, "", " ", "12 ...", 'ends in "\r'
            ),
            collected_at=maybe_edge_case(NEW_YEAR + timedelta(hours=i - 200), None),
        )
        for i in range(400)
    ]
    rows += [{**row, "review_no": row["review_no"] + 1} for row in rows[:20]]
    rows.append(review(5000, "h36", reviewer_name="h36"))
    rows += [
        review(5001, "h37"),
        review(5002, score="1e-5"),
        review(5003, score="12e6"),
    ]
    rng.shuffle(rows)
    return rows


def _make_updates(rng: random.Random) -> list[dict]:
    rows = [
        make_listing(
            0,
            rng.choice(
                [None, _random_text(rng, 4), _random_text(rng, 4), "location_high và"]
            ),
            rng.choice([None, "3", "9", "9"]),
            service=rng.choice([None, "7"]),
            update_no=i,
            hotel_id=rng.choice([None, "h1", "h1", "h30", "new", f"h{i}"]),
            crawled_at=rng.choice([None, NEW_YEAR, NEW_YEAR - timedelta(days=1)]),
        )
        for i in range(30)
    ]
    return rows + rows[:5]


def _make_searches(rng: random.Random) -> list[dict]:
    texts = [None, "", "và", "zzz", "zzz phòng", "location_high", "unrelated", "! ! ,"]
    methods = [None, "cosine"] + ["Generate Similar", "Cosine Similarity"] * 3
    return [
        {
            "query_text": text,
            "search_method": rng.choice(methods),
            "min_comments": rng.choice([None, -5, 0, 5, 10, 29, 1_000_000]),
            "num_results": rng.choice([None, -1, 0, 1, 5, 70, 2_147_483_647]),
        }
        for text in (texts + [_random_text(rng, 2) for _ in range(12)]) * 3
    ]


def _make_requests(rows) -> list[dict]:
    requests = [{**row, "request_id": i} for i, row in enumerate(rows)]
    return requests + requests[::4]


def _make_export_files(header: str, record: str) -> list[dict]:
    contents = [
        f"{header}\n{record}\n\n{record}",
        f"\N{BOM}{header}\r\n{record}\r\n\r\nshort,row\r\n{record},surplus\r\n",
        f"{header}\nmixed\r\n{record}\r\n \n",
        f"{header.lower()}\n{record}\n",
        f"\n{header}\n{record}\n",
        header,
        "",
        None,
    ]
    return [{"file_no": i, "content": content} for i, content in enumerate(contents)]
