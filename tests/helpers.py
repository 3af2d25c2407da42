"""Builders for small literal inputs used across tests."""


def line_table(spark, lines, file="f.txt", extra=None):
    """A line table built from literal lines, with byte offsets as a delivered file has them."""
    rows, offset = [], 0
    for text in lines:
        row = {"file": file, "offset": offset, "line": text}
        if extra:
            row.update(extra)
        rows.append(row)
        offset += len(text.encode("utf-8")) + 1
    schema = "file string, offset bigint, line string"
    if extra:
        schema = ", ".join(f"{k} string" for k in extra) + ", " + schema
        rows = [{k: r[k] for k in list(extra) + ["file", "offset", "line"]} for r in rows]
        return spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    return spark.createDataFrame([(r["file"], r["offset"], r["line"]) for r in rows], schema)
