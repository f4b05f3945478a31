from matchmart.cli import main

main()
