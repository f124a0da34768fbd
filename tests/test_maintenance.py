from datetime import UTC, datetime

from lodgelens.operators.analyzers import PlainAnalyzer
from lodgelens.operators.maintenance import (
    HotelTable,
    IdRegistry,
    RefreshableIndex,
    versions_from_export,
    versions_from_updates,
)
from tests.support import (
    assert_same_rows,
    make_listing,
    make_raw_table,
    table,
    collect_tuples,
    words,
)


def make_update(update_no: int, hotel_id: str, day: int | None, *listing_args) -> dict:
    crawled_at = day and datetime(2024, 1, day, tzinfo=UTC)
    return make_listing(
        0, *listing_args, update_no=update_no, hotel_id=hotel_id, crawled_at=crawled_at
    )


def make_export_versions(spark, *rows):
    return versions_from_export(make_raw_table(spark, "hotels", list(rows)))


def make_update_versions(spark, *rows):
    return versions_from_updates(make_raw_table(spark, "hotel_updates", list(rows)))


def test_merge_ignores_stale_and_replayed_batches(spark, tmp_path):
    hotels = HotelTable(spark, str(tmp_path))
    exported = make_export_versions(
        spark,
        make_listing(1),
        make_listing(2, "first"),
        make_listing(3, "again", hotel_id="h2"),
    )
    tied_updates = make_update(5, "h1", 9, None), make_update(4, "h1", 9)
    latest = make_update_versions(
        spark, *tied_updates, make_update(6, "h7", None, "new")
    )
    hotels.merge(exported)
    hotels.merge(latest)
    revision = hotels.revision()

    for versions in (
        latest,
        exported,
        make_update_versions(
            spark, make_update(8, "h1", 2), make_update(9, "h1", None)
        ),
    ):
        hotels.merge(versions)

    assert hotels.revision() == revision
    assert collect_tuples(
        hotels.read(), "hotel_id", "origin", "origin_no", "hotel_description"
    ) == [
        ("h1", "update", 5, None),
        ("h2", "export", 2, "first"),
        ("h7", "update", 6, "new"),
    ]


def test_incremental_index_refresh_matches_full_rebuild(spark, tmp_path):
    analyzer = PlainAnalyzer(words(spark, "và"))
    exported = make_export_versions(
        spark,
        make_listing(1, "aa", location=None),
        make_listing(2, "old"),
        make_listing(3, "gone"),
    )
    updates = make_update_versions(
        spark, make_update(1, "h2", 1, "new và", "3"), make_update(2, "h3", 1, None)
    )
    refreshed, rebuilt = (
        RefreshableIndex(spark, str(tmp_path / n), analyzer) for n in "ab"
    )
    rebuilt.merge(exported.unionByName(updates))
    refreshed.merge(exported)
    assert ("h1", "location_high") in collect_tuples(
        refreshed.read(), "hotel_id", "term"
    )

    refreshed.merge(updates)
    files = sorted(refreshed.read().inputFiles())
    refreshed.merge(updates)

    terms = collect_tuples(refreshed.read(), "hotel_id", "term")
    assert {("h1", "location_low"), ("h2", "new")} <= set(terms)
    assert not {"old", "gone", "và"} & {term for _, term in terms}
    assert sorted(refreshed.read().inputFiles()) == files
    assert_same_rows(collect_tuples(refreshed.read()), collect_tuples(rebuilt.read()))


def test_assigned_ids_are_stable_across_loads(spark, tmp_path):
    registry = IdRegistry(spark, str(tmp_path))
    loads = {
        1: [("m", "x"), ("m", "x"), ("c", "x")],
        2: [("a", "x"), ("m", "m"), ("z", "x")],
    }
    for load_no in (1, 2, 2, 1):
        registry.extend(
            table(spark, "guest_key string, hotel_id string", loads[load_no]), load_no
        )
    assert collect_tuples(registry.read()) == [
        ("guest", "a", 2, 2),
        ("guest", "c", 0, 1),
        ("guest", "m", 1, 1),
        ("guest", "z", 3, 2),
        ("hotel", "m", 1, 2),
        ("hotel", "x", 0, 1),
    ]
