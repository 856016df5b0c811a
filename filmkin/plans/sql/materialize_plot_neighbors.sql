WITH cosines AS ${plot_smooth_cosines}
SELECT * FROM ${ten_after_the_first}
