from devpulse.sources.landing import read_landed, read_landing_stream


def drained_rows(spark, path, scratch):
    out = f"{scratch}/out"
    read_landing_stream(spark, path).writeStream.format("parquet").option("checkpointLocation", f"{scratch}/state") \
        .trigger(availableNow=True).start(out).awaitTermination()
    return spark.read.parquet(out).count()


def test_a_file_and_a_folder_stream_alike(spark, sf_dir, tmp_path):
    landed = read_landed(spark, sf_dir, "repo_search_pages")
    landed.repartition(3).write.parquet(f"{tmp_path}/folder.parquet")
    rows = landed.count()
    assert drained_rows(spark, f"{sf_dir}/repo_search_pages.parquet", f"{tmp_path}/a") == rows
    assert drained_rows(spark, f"{tmp_path}/folder.parquet", f"{tmp_path}/b") == rows
    assert drained_rows(spark, f"file://{tmp_path}/folder.parquet/", f"{tmp_path}/c") == rows
