select * from $page_window_counts where stragglers > 0
