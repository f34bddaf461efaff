select min(seq) as seq, user_id, behavior, channel, ts from marketing_log where ts is not null group by all
