"""Check the JSON ingestion jobs against Python's built-in JSON decoder."""

from __future__ import annotations

import json
from datetime import date

import pytest

from millwatch import PI
from millwatch.operators.parsing import InputError
from millwatch.plans import inputs
from tests import brute_force as plain
from tests.compare import assert_same_rows
from tests.plants import make_raw_plc_payload


def iter_fields_with_parent(text, sensor_type="plc"):
    for item in plain.parse_items(text) or []:
        yield from (("", *field) for field in plain.as_dict(item).items())
        if sensor_type == "plc":
            yield from (
                ("value", *field)
                for field in plain.as_dict(plain.as_dict(item).get("value")).items()
            )


def test_flattens_plc_archive(spark, plant):
    readings = plain.parse_topic_readings(plant.rows("plc_messages"))
    expected = [(r.message_id, r.item_no, r.machine_id, *r.vector) for r in readings]
    assert_same_rows(inputs.plc_flatten(spark, plant.dir), expected)


def test_renames_pi_archive_fields(spark, plant):
    expected = [
        (r.message_id, r.item_no, *r.vector)
        for r in plain.parse_topic_readings(plant.rows("pi_messages"), "pi")
    ]
    assert_same_rows(
        inputs.pi_rename(spark, plant.dir).select(
            "message_id", "item_no", *PI.features
        ),
        expected,
    )


def test_rejected_readings(spark, plant):
    expected = [
        (m.message_id, *reject)
        for m in plant.rows("plc_messages")
        for reject in plain.find_rejects(m.payload)
    ]
    assert_same_rows(inputs.plc_rejected_readings(spark, plant.dir), expected)


def test_strict_mode_fails_on_bad_input_only(spark, awkward_plant, idle_plant):
    with pytest.raises(InputError, match="unusable input.*message_id"):
        inputs.plc_rejected_readings(spark, awkward_plant.dir, strict=True)
    assert inputs.plc_rejected_readings(spark, idle_plant.dir, strict=True).count() == 0


def test_quoted_number_recovery(spark, plant):
    readings = plain.parse_topic_readings(plant.rows("plc_messages"), quoted=True)
    recovered = [
        reading for reading in readings if reading.is_usable and reading.n_quoted
    ]
    expected = [
        (r.message_id, r.item_no, r.machine_id, *r.vector, r.n_quoted)
        for r in recovered
    ]
    assert_same_rows(inputs.plc_quoted_number_recovery(spark, plant.dir), expected)


def test_document_vectors_and_rejected_records(spark, plant, tmp_path):
    files = plant.rows("plc_documents")
    readings = [
        (file, reading)
        for file in files
        for reading in plain.parse_text_readings(file.content, quoted=True)
    ]
    result = inputs.document_feature_vectors(spark, plant.dir, output_dir=str(tmp_path))
    assert_same_rows(
        result,
        [
            (f.file_id, r.item_no, r.machine_id, r.vector)
            for f, r in readings
            if r.is_usable
        ],
    )

    unusable = [
        (file.file_path, reading.item_no)
        for file, reading in readings
        if not reading.is_usable
    ]
    without_readings = [
        (file.file_path, 0) for file in files if not plain.parse_items(file.content)
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_documents"))
    assert_same_rows(
        rejected_df.select("file_path", "item_no"), unusable + without_readings
    )
    assert {row.file_id for row in result.collect() + rejected_df.collect()} == {
        file.file_id for file in files
    }


def test_document_vectors_from_input_dir(spark, idle_plant, tmp_path):
    nested = tmp_path / "in" / "line [2]"
    nested.mkdir(parents=True)
    (nested / "a+b 100%.json").write_text("plain text, made up for the test")
    (nested / "array.json").write_text(
        f"[\n{make_raw_plc_payload('1')},\n{make_raw_plc_payload('2')}\n]"
    )
    (nested.parent / "lines.json").write_text(
        f"{make_raw_plc_payload('3')}\n{make_raw_plc_payload('4')}\n"
    )
    for name, text in {
        "blank.json": " \n",
        "none.json": "[]",
        "zero bytes.json": "",
        "_hidden": make_raw_plc_payload(),
    }.items():
        (nested / name).write_text(text)

    dirs = {"input_dir": str(nested.parent), "output_dir": str(tmp_path)}
    result = inputs.document_feature_vectors(spark, idle_plant.dir, **dirs)
    assert sorted(row.features[1] for row in result.collect()) == [1, 2, 3]
    reasons = {"a+b 100%.json": "malformed", "_hidden": "hidden"}
    reasons |= dict.fromkeys(["blank.json", "none.json", "zero bytes.json"], "empty")
    rejects = spark.read.parquet(str(tmp_path / "rejected_documents")).collect()
    assert_same_rows(
        [(row.file_path.partition("line [2]/")[2], row.reason) for row in rejects],
        reasons.items(),
    )
    audit_df = (
        inputs.document_loss_audit(spark, idle_plant.dir, input_dir=dirs["input_dir"])
        .groupBy("status")
        .count()
    )
    assert dict(audit_df.collect()) == {
        "complete": 2,
        "partial": 1,
        "empty": 2,
        "malformed": 1,
        "hidden": 1,
    }


def test_json_lines_scan(spark, plant):
    expected = [
        (file.file_id, line_no, reading.item_no, reading.machine_id, *reading.vector)
        for file in plant.rows("plc_documents")
        for line_no, line in enumerate(file.content.split("\n"), start=1)
        for reading in plain.parse_text_readings(line, quoted=True)
        if reading.is_usable
    ]
    assert_same_rows(inputs.document_lines_scan(spark, plant.dir), expected)


def test_loss_audit(spark, plant):
    def audit_document(text):
        item_counts, remainders = [], []
        while text.strip(plain.WHITE_SPACE) and plain.parse_items(text) is not None:
            item_counts.append(len(plain.parse_items(text)))
            text = text.lstrip(plain.WHITE_SPACE)
            text = text[json.JSONDecoder().raw_decode(text)[1] :]
            remainders.append(text.strip(plain.WHITE_SPACE))
        if not item_counts:
            return "malformed" if text.strip(plain.WHITE_SPACE) else "empty", 0, 0, 0
        return (
            "partial" if remainders[0] else "complete",
            len(item_counts),
            item_counts[0],
            sum(item_counts[1:]),
        )

    expected = [
        (file.file_id, file.file_path, *audit_document(file.content))
        for file in plant.rows("plc_documents")
    ]
    assert_same_rows(inputs.document_loss_audit(spark, plant.dir), expected)


def test_schema_inference(spark, plant):
    def infer_type(values):
        value_types = {type(value) for value in values}
        if values and all(map(plain.is_long, values)):
            return "long"
        if values and value_types <= {int, float}:
            return "double"
        type_names = {bool: "boolean", dict: "struct", list: "array"}
        return (
            type_names.get(value_types.pop(), "string")
            if len(value_types) == 1
            else "string"
        )

    fields = [
        field
        for file in plant.rows("plc_documents")
        for field in iter_fields_with_parent(file.content)
    ]
    expected = []
    for field_path, group in plain.group_by(fields, lambda field: field[:2]).items():
        values = [value for _, _, value in group if value is not None]
        expected.append(
            (*field_path, infer_type(values), len(group), len(group) - len(values))
        )
    assert_same_rows(inputs.document_schema_inference(spark, plant.dir), expected)


def test_unknown_fields(spark, plant):
    known_fields = {
        ("plc", ""): ["Machine Id", "value"],
        ("plc", "value"): plain.PLC_NAMES,
        ("pi", ""): plain.PI_NAMES,
    }
    occurrences = [
        (topic, parent, name, message.arrived_at)
        for topic in ("plc", "pi")
        for message in plant.rows(f"{topic}_messages")
        for parent, name, _ in iter_fields_with_parent(message.payload, topic)
        if name not in known_fields[topic, parent]
    ]
    groups = plain.group_by(occurrences, lambda occurrence: occurrence[:3])
    expected = [
        (*key, len(group), min(group)[3], max(group)[3])
        for key, group in groups.items()
    ]
    assert_same_rows(inputs.topic_unknown_fields(spark, plant.dir), expected)


def test_sender_quality(spark, plant):
    expected = []
    for topic in ("plc", "pi"):
        for key, messages in plain.group_by(
            plant.rows(f"{topic}_messages"), lambda m: m.message_key
        ).items():
            items = [plain.parse_items(message.payload) for message in messages]
            usable = [
                reading.is_usable
                for reading in plain.parse_topic_readings(messages, topic)
            ]
            expected.append(
                (
                    topic,
                    key,
                    len(items),
                    items.count([]),
                    items.count(None),
                    len(usable),
                    sum(usable),
                )
            )
    assert_same_rows(inputs.sender_message_quality(spark, plant.dir), expected)


def test_compaction_preserves_values_and_is_idempotent(spark, awkward_plant, tmp_path):
    first_run = inputs.landed_table_compaction(
        spark, awkward_plant.dir, output_dir=str(tmp_path)
    ).collect()
    assert_same_rows(
        inputs.landed_table_compaction(
            spark, awkward_plant.dir, output_dir=str(tmp_path)
        ),
        first_run,
    )

    originals = {row.reading_id: vars(row) for row in awkward_plant.rows("pi_readings")}
    compacted_df = spark.read.parquet(str(tmp_path / "pi_readings_by_day"))
    assert_same_rows(
        compacted_df.select(*originals[-1]),
        [row.values() for row in originals.values()],
    )
    assert {None, date(1969, 12, 31)} <= {
        row.read_date for row in compacted_df.collect()
    }
