SELECT patent_id, inventor_id, inventor_sequence FROM patent_inventors
