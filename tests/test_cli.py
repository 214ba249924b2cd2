import pytest

from reelfactor import cli
from reelfactor.plans import reporting_sql
from reelfactor.sources.versions import read_published
from reelfactor.streaming.ratings import read_file_load_stats
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.fixture
def files(tmp_path):
    ratings = [
        f"{user_id},{movie_id},{1 + user_id * movie_id % 5}"
        for user_id in range(12)
        for movie_id in range(user_id)
    ]
    (tmp_path / "ratings.csv").write_text("\n".join(["user,movie,stars", *ratings]))
    movies = [f'{movie_id},"Movie, Part {movie_id}"' for movie_id in range(12)]
    (tmp_path / "movies.csv").write_text("\n".join(["movie,title", *movies]))
    return tmp_path


def test_sweep_accepts_paths_seed_and_iterations(spark, files, output_dir):
    path_args = ["--ratings-path", f"{files}/ratings.csv", "--output-dir", output_dir]
    cli.main(
        [
            "sweep-grid",
            *path_args,
            *"--seed 9 --iterations 2 --ranks 2 --regs 0.1 0.2".split(),
        ]
    )
    grid_errors_df = read_published(spark, f"{output_dir}/grid_errors")
    hyperparams = collect_sorted_tuples(
        grid_errors_df, "als_rank", "reg", "iterations", "seed"
    )
    assert hyperparams == [(2, 0.1, 2, 9), (2, 0.2, 2, 9)]


def test_recommend_accepts_paths_and_list_size(spark, files, output_dir, capsys):
    path_args = [
        "--ratings-path",
        f"{files}/ratings.csv",
        "--movies-path",
        f"{files}/movies.csv",
    ]
    cli.main(
        [
            "recommend-from-files",
            *path_args,
            "--output-dir",
            output_dir,
            "--list-size",
            "2",
        ]
    )
    list_sizes = dict(
        collect_sorted_tuples(
            read_published(spark, f"{output_dir}/lists").groupBy("user_id").count()
        )
    )
    assert list_sizes == dict.fromkeys(range(1, 10), 2) | {10: 1}
    assert "Movie, Part" in capsys.readouterr().out


def test_only_new_files_are_loaded(spark, tmp_path, output_dir):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    options = [
        "--inbox-dir",
        str(inbox_dir),
        "--output-dir",
        output_dir,
        "--header",
        "who,what,stars",
    ]
    for user_id in (1, 2):
        (inbox_dir / f"{user_id}.csv").write_text(f"who,what,stars\n{user_id},7,3.5\n")
        cli.main(["load-new-rating-files", *options])
    load_stats = collect_sorted_tuples(read_file_load_stats(spark, output_dir))
    assert load_stats == [("1.csv", 2, 1, 1, 0, 3.5), ("2.csv", 2, 1, 1, 0, 3.5)]


def test_save_as_publishes_report(spark, odd_dir, output_dir):
    cli.main(
        ["best-setting", "--data-dir", odd_dir, "--save-as", output_dir, "--show", "0"]
    )
    expected = run_sql(reporting_sql.BEST_SETTINGS, odd_dir)
    assert_same_rows(read_published(spark, output_dir), expected)


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--show" in capsys.readouterr().out
