"""Four made-up collector runs over two channels: gaps, a failed download, videos that vanish and return."""

import datetime as dt

from reelhist import schemas

TEXTS = {"v1": "[Red fox] one", "v2": "[Brown bear] two", "v3": "[Fox and bear] three", "v4": "[Quiet day] four",
         "v5": "[Quiet fox] five"}
# Per run and channel: (video, views, likes, comments, er); None is a failed download.
RUNS = {
    "20240301-1000": {"A": [("v1", 100, 10, 1, 0.11), ("v2", 50, 5, 0, 0.10)], "B": [("v3", 10, 1, 0, 0.10)]},
    "20240302-1000": {"A": [("v1", 130, 9, 2, 0.08)], "B": [("v3", 15, 2, 0, 0.13), ("v4", 7, 0, 0, 0.0)]},
    "20240305-1000": {"A": [("v1", 190, 12, 2, 0.07)], "B": None},
    "20240306-1000": {"A": [("v1", 200, 12, 3, 0.07), ("v2", 80, 6, 1, 0.09)],
                      "B": [("v3", 40, 4, 1, 0.12), ("v5", 1, 0, 0, 0.0)], "C": None},
}


def write_inputs(spark, folder, modified=None):
    """Write the runs as the loader's input tables; ``modified`` gives some (run, channel) files another time."""
    lines, files, rows = [], [], []
    for run, channels in RUNS.items():
        for n, (channel, videos) in enumerate(channels.items(), 1):
            path = "none" if videos is None else f"./data/{run}_{channel}.xlsx"
            lines.append((run, n, f"https://www.tube.example/channel/{channel}", "failed" if videos is None else "OK",
                          path, f"Channel {channel}", "cartoon", channel, None))
            if videos is not None:
                usual = dt.datetime.strptime(run, "%Y%m%d-%H%M") + dt.timedelta(minutes=5)
                files.append((path, (modified or {}).get((run, channel), usual), 100))
            rows += [(path, i, f"https://www.tube.example/watch?v={v}", "tube", likes, 0, comments, views, er, TEXTS[v],
                      "2024-02-28 12:00:00") for i, (v, views, likes, comments, er) in enumerate(videos or [], 2)]
    channels = [(f"Channel {c}", f"https://www.tube.example/channel/{c}", "cartoon", 0, c, 0) for c in "AC"]
    rules = [(1, "fox", "Fox", "any"), (2, "bear", "Bear", "any")]
    for name, schema, data in (("manifest_lines", schemas.MANIFEST_LINES, lines), ("export_files", schemas.EXPORT_FILES, files),
                               ("export_rows", schemas.EXPORT_ROWS, rows), ("channels", schemas.CHANNELS, channels),
                               ("keyword_rules", schemas.KEYWORD_RULES, rules)):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
