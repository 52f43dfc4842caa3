"""Build CSV files and ZIP archives from synthetic test data."""

import io
import warnings
import zipfile
from datetime import datetime, timedelta

GAMES_HEADER = ",".join(f"field{index}" for index in range(16))
LINESCORES_HEADER = "gamePk,inning,half,battingteamid,runs,hits,errors,leftOnBase"
RUNNERS_HEADER = (
    "gamePk,atBatIndex,playIndex,playId,runnerid,runnerfullname,"
    "originBase,start,end,outBase,isOut,eventType,movementReason"
)


def make_game_record(
    gamepk, gamedate="2025-04-01T17:00:00Z", away_score=3, venue="Park"
):
    return f"{gamepk},{gamedate},2025-04-01,1,R,F,Final,1,Ants,{away_score},2,Bees,2,9,{venue},9"


def line_records(gamepk, *runs):
    return [
        f"{gamepk},{index // 2 + 1},{index % 2},{index % 2 + 1},{value},1,0,0"
        for index, value in enumerate(runs)
    ]


def make_runner_record(gamepk, atbat, playid="", event="single"):
    return f"{gamepk},{atbat},0,{playid},10,Ana Test,,,1B,,False,{event},"


def make_csv_bytes(header, *records):
    return "".join(f"{line}\n" for line in (header, *records)).encode()


class _NonSeekableStream(io.BytesIO):
    """A non-seekable buffer that forces ZIP writers to put sizes in trailing data descriptors."""

    def seek(self, *_):
        raise OSError("not seekable")


def make_zip_bytes(members, compression=zipfile.ZIP_DEFLATED, streamed=False):
    buffer = _NonSeekableStream() if streamed else io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def deliver(folder, archive_id, zip_bytes):
    """Write an archive to a landing folder. Higher archive IDs get later arrival timestamps."""
    arrived_at = datetime(2025, 5, 1) + timedelta(hours=archive_id)
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{arrived_at:%Y%m%dT%H%M%S.%f}_{archive_id}.zip").write_bytes(zip_bytes)
