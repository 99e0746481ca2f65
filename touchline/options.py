"""Parameters of curation and analysis, held in frozen dataclasses.

Defaults are the library's standard settings; the helpers at the bottom build the
rule sets used by the curated table (``standard_rules``) and the production label
(``shipped_rule``).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class ZoneGeometry:
    """Cuts of the pitch-zone classifier, in metres from the pitch edges."""

    box_depth: float = 16.5
    channel_depth: float = 35.0
    side_inset: float = 13.84
    center_divisor: float = 6.0


@dataclass(frozen=True)
class SpeedBands:
    """Inclusive upper bounds (m/s) of the first five speed bands; faster is ``sprinting``."""

    standing: float = 0.2
    walking_low_speed: float = 2.0
    jogging_moderate_running: float = 4.0
    running: float = 5.5
    high_speed_running: float = 7.0

    def labelled(self) -> list[tuple[str, float]]:
        return [
            ("standing", self.standing),
            ("walking_low_speed", self.walking_low_speed),
            ("jogging_moderate_running", self.jogging_moderate_running),
            ("running", self.running),
            ("high_speed_running", self.high_speed_running),
        ]


@dataclass(frozen=True)
class EventRule:
    """One release rule: a touch in the distance band, then the ball leaves at speed.

    ``band_high`` of None means the curation's fallback touch distance.
    """

    name: str
    lookahead: int = 5
    band_low: float = 0.0
    band_high: float | None = None
    leaving_distance: float = 1.5
    ball_speed: float = 0.0

    def normalised(self, fallback_touch: float) -> "EventRule":
        name = self.name.strip().casefold()
        if not name:
            raise ValueError("event rule names must not be empty")
        return replace(
            self,
            name=name,
            lookahead=max(1, int(self.lookahead)),
            band_high=fallback_touch if self.band_high is None else self.band_high,
        )


@dataclass(frozen=True)
class Switches:
    """Which derived columns the curated table carries."""

    pitch_zone: bool = True
    ball_zone: bool = True
    min_split: bool = True
    frame_bucket: bool = True
    player_ball_distance: bool = True
    possession: bool = True
    speed_band: bool = True
    events: bool = True

    @staticmethod
    def all_off() -> "Switches":
        return Switches(False, False, False, False, False, False, False, False)


@dataclass(frozen=True)
class ColumnNames:
    """Output names of the renameable derived columns."""

    pitch_zone: str = "pitch_zone"
    ball_zone: str = "ball_zone"
    player_ball_distance: str = "player_ball_distance"
    has_ball_possession: str = "has_ball_possession"
    player_speed_band: str = "player_speed_band"
    event_type: str = "event_type"
    frame_bucket: str = "frame_bucket"
    min_split: str = "min_split"


@dataclass(frozen=True)
class CurationOptions:
    """Everything that shapes the curated fact table."""

    model: str = "denormalized"
    frames_per_bucket: int = 500
    possession_radius: float = 1.75
    possession_min_frames: int = 5
    fallback_touch_distance: float = 0.2
    event_label_frames: int = 1
    event_rules: tuple[EventRule, ...] = ()
    speed_bands: SpeedBands = field(default_factory=SpeedBands)
    zones: ZoneGeometry = field(default_factory=ZoneGeometry)
    switches: Switches = field(default_factory=Switches)
    names: ColumnNames = field(default_factory=ColumnNames)
    fallback_pitch_length: float = 105.0
    fallback_pitch_width: float = 68.0
    teams: tuple[str, ...] = ("home", "away")
    # Frames per work unit of the track windows; a long feed is split into
    # chunks of this many frames so no single task holds a whole track.
    frames_per_chunk: int = 2500
    # Dimensions at most this many rows are broadcast; larger ones are shuffled.
    max_broadcast_rows: int = 2_000_000

    def rules(self) -> list[EventRule]:
        return [r.normalised(self.fallback_touch_distance) for r in self.event_rules]

    def with_(self, **changes) -> "CurationOptions":
        return replace(self, **changes)


def standard_rules() -> tuple[EventRule, ...]:
    """Pass and shot rules of the standard curated table."""
    return (
        EventRule("pass", lookahead=5, leaving_distance=1.2, ball_speed=5.2),
        EventRule("shot", lookahead=5, leaving_distance=1.5, ball_speed=11.2),
    )


def shipped_rule() -> tuple[EventRule, ...]:
    """The single production rule: a close touch in the 0.8 to 0.85 m band."""
    return (
        EventRule(
            "pass/shot/clearance",
            lookahead=8,
            band_low=0.8,
            band_high=0.85,
            leaving_distance=1.5,
            ball_speed=5.2,
        ),
    )


def standard_options() -> CurationOptions:
    """The standard curated table: denormalized, every derived column, pass and shot rules."""
    return CurationOptions(event_rules=standard_rules())


def minimal_options() -> CurationOptions:
    """Normalized model with every derived column switched off."""
    return CurationOptions(model="normalized", switches=Switches.all_off())


@dataclass(frozen=True)
class LandingLayout:
    """Where provider files land, as seen in the landing listing."""

    tracking_folder: str = "/landing/tracking/2025-26/"
    metadata_folder: str = "/landing/metadata/2025-26/"


@dataclass(frozen=True)
class CompactionOptions:
    """Output layout: target sizes of batches and of the files in them, and Parquet writer settings."""

    target_mb: float = 300.0
    file_mb: float = 150.0
    file_rows: int = 1_000_000
    row_group_rows: int = 250_000
    codec: str = "zstd"
