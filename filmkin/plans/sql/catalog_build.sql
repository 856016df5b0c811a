WITH films AS ${catalog}
SELECT * FROM ${lists_as_text}
