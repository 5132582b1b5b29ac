from tarmac.schemas import FLIGHT_CSV_LINES
from tarmac.sources import replay
from tests.helpers import create_df, jobs_started


def test_restore_files_scales_task_count_with_line_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "SORTED_LINES_PER_TASK", 5, raising=False)
    line_numbers = {"a.csv": range(200), "b.csv": range(57, 107)}
    lines = [
        (name, n, f"{name} {n}")
        for name in line_numbers
        for n in reversed(line_numbers[name])
    ]
    with jobs_started(spark) as job_ids:
        replay.restore_files(
            create_df(spark, lines, FLIGHT_CSV_LINES), str(tmp_path), 25
        )

    for name, (header, *data_lines) in line_numbers.items():
        for part in {n // 25 for n in data_lines}:
            (part_file,) = tmp_path.glob(f"file_name={name}/part={part}/part-*")
            expected = [header, *(n for n in data_lines if n // 25 == part)]
            assert part_file.read_text().splitlines() == [
                f"{name} {n}" for n in expected
            ]
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert max(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids) >= 50
