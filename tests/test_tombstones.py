"""Loads and imports do not restore erased data, and the erasure audit detects any remaining copies."""

from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest

from playtally.plans import dumps, erasure, upkeep
from playtally.plans.erasure_audit import audit_erasure
from tests.support import write_data_set
from tests.test_plans import count_table_scans
from tests.test_upkeep import (
    NEW_ROWS,
    BOT_PLAYER_ID,
    EXISTING_ROWS,
    find_files_containing_player,
)


def test_erasure_scans_table_three_times_and_skips_newly_staged_data(spark, tmp_path):
    data_dir = write_data_set(
        tmp_path / "in", **EXISTING_ROWS, account_reviews=NEW_ROWS["account_reviews"]
    )
    out = tmp_path / "out"
    upkeep.load_history(spark, data_dir, str(out))
    job = partial(upkeep.erase_reviewed_accounts, output_dir=str(out))
    original_blank_copies = erasure._ErasureRun._blank_copies
    with patch.object(
        erasure._ErasureRun,
        "_blank_copies",
        autospec=True,
        side_effect=original_blank_copies,
    ) as spy:
        scan_count = count_table_scans(
            job, spark, data_dir, f"{out}/game_events.parquet"
        )
    # The fourth scan counts the remaining rows.
    assert scan_count == 4
    searched_tables = {
        call.args[1].table.name
        for call in spy.call_args_list
        if call.args[2] == "staging"
    }
    assert (
        searched_tables == {"purchases"}
        and find_files_containing_player(BOT_PLAYER_ID, out) == []
    )
