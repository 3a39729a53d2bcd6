import random

from stakeline.operators.companies import resolve_companies
from stakeline.operators.components import connected_components
from stakeline.schemas import INSTRUMENTS, TICKER_CHANGES
from stakeline.workspace import store
from tests.support import assert_same_rows, day


def test_shuffled_chain_and_star_graph_converge_in_few_iterations(frame):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(999, leaf) for leaf in range(500, 900)],
    ]
    edges += [(999, 500), (1000, 1000), (1001, None)]
    checkpoints = []

    def record_checkpoint(edges_df):
        checkpoints.append(store(edges_df))
        return checkpoints[-1]

    assert_same_rows(
        connected_components(frame(edges, "one long, other long"), record_checkpoint),
        [
            *[(node, 0) for node in range(1, 200)],
            *[(n, 500) for n in (*range(501, 900), 999)],
        ],
    )
    assert len(checkpoints) <= 12


def test_resolve_companies_matches_on_names_and_renamed_symbols_but_not_nulls(frame):
    ticker_changes = frame(
        [("OLD", "MID", day(1)), ("MID", "NEW", day(2))], TICKER_CHANGES
    )
    expected = [
        ("Acme", " old", 2, "NEW", "B", 4),
        ("Other", "NEW", 1, "NEW", "B", 4),
        ("OTHER ", "B", 1, "B", "B", 4),
        ("acme", None, 1, None, "B", 4),
        ("é", "", 1, None, None, 1),
        ("É", "E", 1, "E", "E", 1),
        (None, None, 1, None, None, 1),
        (" ", None, 1, None, None, 1),
    ]
    instruments = frame(
        [row[:2] for row in expected for _ in range(row[2])], INSTRUMENTS
    )
    assert_same_rows(resolve_companies(instruments, ticker_changes), expected)
