"""Schema definitions for the scoring app's tables."""

from __future__ import annotations

GAMES = "games"
SITUATIONS = "situations"
PITCHES = "pitches"
ACCOUNTS = "app_users"
PLAY_TABLES = (GAMES, SITUATIONS, PITCHES)
SOURCE_TABLES = (*PLAY_TABLES, ACCOUNTS)

_LINE_UP = "array<struct<battingOrder: double, name: string>>"

ITEM_SCHEMAS = {
    GAMES: f"""
        id string, owner string, firstAttackTeam string, secondAttackTeam string, date string,
        firstAttackMember {_LINE_UP}, secondAttackMember {_LINE_UP}, pk string, updatedAt string
    """,
    SITUATIONS: """
        id string, gameId string, owner string, pitcher string, throw string, batter string,
        bat string, topOrBottom string, title string, inning double, outCounts double,
        runner string, firstAttackTeamScore double, secondAttackTeamScore double,
        detailsForNextBatter struct<battingOrder: double, memo: string>, updatedAt string
    """,
    PITCHES: """
        id string, situationId string, owner string, breakingBall string, pitchResult string,
        strikes double, balls double, sequence double, speed string,
        pitchXPosition double, pitchYPosition double,
        pitchInfo struct<target: struct<x: decimal(6, 2), y: decimal(6, 2)>, tags: array<string>>,
        updatedAt string
    """,
    ACCOUNTS: "id string, owner string, username string, email string, pk string, updatedAt string",
}

# One row per item for each export that contains it.
EXPORT_SCHEMAS = {
    table: f"{columns}, export_hour timestamp_ntz"
    for table, columns in ITEM_SCHEMAS.items()
}

# Landing files archived as table rows. A higher file_id means the file was written later.
FILE_ARCHIVE = "landing_files"
FILE_ARCHIVE_SCHEMA = "file_id bigint, table_name string, export_hour timestamp_ntz, file_path string, body string"
