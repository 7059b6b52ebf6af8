"""A small arc export like the ones the jobs receive: a banner, an ARC
marker, an arc header of seven width-10 integers and 17 coordinate lines in
``%.14E %.14E`` form, with grid points next to near copies of themselves."""

POINTS = [
    (-159.245029993981, 74.8969000001929), (-159.241910000683, 74.8969999999781),
    (-159.24191, 74.897), (-159.239060024769, 74.8969300006084), (-159.23906, 74.89693),
    (-159.235610021412, 74.8969399999379), (-159.23561, 74.89694), (-159.23203, 74.89713),
    (-159.232029978429, 74.8971300009404), (-159.22836, 74.89729),
    (-159.228359990625, 74.8972900016059), (-159.2262, 74.89766),
    (-159.226199992672, 74.8976600003587), (-159.22334, 74.8978),
    (-159.223339978969, 74.8978000016719), (-159.22095, 74.89799),
    (-159.220949983984, 74.8979900013995),
]

HEADER = [
    "EXP  0 /survey/export/line0001.e00",
    "ARC  3",
    "".join(f"{v:>10d}" for v in (1, 1, 0, 0, 1, 2, 17)),
]

LINES = HEADER + [f"{x:.14E} {y:.14E}" for x, y in POINTS]

# Expected keying output: (x_key, y_micro) per coordinate line.
KEYED = [
    (159245029, 74896900), (159241910, 74896999), (159241910, 74897000),
    (159239060, 74896930), (159239060, 74896930), (159235610, 74896939),
    (159235610, 74896940), (159232030, 74897130), (159232029, 74897130),
    (159228360, 74897290), (159228359, 74897290), (159226200, 74897660),
    (159226199, 74897660), (159223340, 74897800), (159223339, 74897800),
    (159220950, 74897990), (159220949, 74897990),
]

# Expected signal output: one row per key, earliest line's value.
SIGNALS = [
    (159245029, 74896900, 11926959012510100), (159241910, 74896999, 11926741174028090),
    (159239060, 74896930, 11926516730085800), (159235610, 74896939, 11926259768797790),
    (159232030, 74897130, 11926022051073900), (159232029, 74897130, 11926021976176770),
    (159228360, 74897290, 11925772655144400), (159228359, 74897290, 11925772580247110),
    (159226200, 74897660, 11925669790692000), (159226199, 74897660, 11925669715794340),
    (159223340, 74897800, 11925477874652000), (159223339, 74897800, 11925477799754200),
    (159220950, 74897990, 11925329120890500), (159220949, 74897990, 11925329045992510),
]


def lines_df(spark, lines, file_name="f.e00"):
    """Build (file_name, line_no, line) rows from a list of texts."""
    rows = [(file_name, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")
