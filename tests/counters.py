"""Count the rows that a job reads."""


def with_row_counter(df):
    """Return a DataFrame with the same rows and an accumulator counting the rows read so far."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter
